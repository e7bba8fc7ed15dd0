"""Stages of the corpus pipeline on rows with missing, shared and repeated ids.

The texts are made up for the tests.
"""

from collections import Counter

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(name, n=40):
    return " ".join(f"{name}{i}" for i in range(n))


def rows_of(spark, texts):
    return spark.createDataFrame([(i, text, "en", "a", len(text or "")) for i, text in texts], DOCS)


def test_mix_keeps_rows_without_an_id(spark):
    docs = rows_of(spark, [(None if i % 2 else i, words(f"w{i}x")) for i in range(40)])
    mixed = Counter(r.text for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
    assert len(mixed) == 40
    # One source at a rate of 1.5: some rows without an id are taken twice, others once.
    assert {mixed[words(f"w{i}x")] for i in range(1, 40, 2)} == {1, 2}


def test_near_duplicates_keep_unique_texts_of_shared_ids_and_one_row_of_each_group(spark):
    copied, own, repeated = words("copied"), words("own"), words("repeated")
    texts = [(1, copied), (5, copied), (5, own), (7, repeated), (7, repeated), (8, repeated + " end"), (9, None), (9, None), (None, "x y")]
    docs = rows_of(spark, texts)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter(
        [(1, copied), (5, own), (7, repeated), (9, None), (9, None), (None, "x y")]
    )
    decided = corpus_pipeline.near_duplicates(docs).collect()
    assert len(decided) == len(texts)
    assert sorted((r.component_id, r.kept) for r in decided if r.doc_id == 5) == [(1, False), (5, True)]
