"""Corpus operators on small rows made up for the tests, against plain Python.

The texts are invented, the insults and odd values in them included.
"""

import itertools
import math
import os
import random
import tempfile
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from contrail.llm.boilerplate_lines import remove_boilerplate_lines
from contrail.llm.mixing import repetitions, source_targets
from contrail.llm.near_duplicates import near_duplicates
from contrail.llm.packing import best_fit, pack_sequences
from contrail.llm.quality import rate_quality
from contrail.llm.sharding import assign_shards, schedule
from contrail.llm.token_counts import count_tokens
from contrail.llm.toxicity import Grammar, learn_grammar, score_toxicity
from contrail.llm.vector_search import nearest_by_inner_product

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def sentence(rng, words):
    return " ".join(rng.choice("red blue green tall small old new stone river cloud tree house".split()) + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def corpus():
    """Texts with exact and near copies, repeated rows, nulls, blanks and one long text."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.randrange(1, 120)) for _ in range(60)]
    for i in range(20):
        words = texts[i].split()
        for _ in range(rng.randrange(1, 4)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[0], texts[1].upper(), None, "", " \t\n ", "one", "One", "é ü\xa0x", sentence(rng, 30_000)]
    rows = [(i, text, rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None]), 1) for i, text in enumerate(texts)]
    return [*rows, rows[3], rows[-7]]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def words_of(text):
    return [w.decode() for w in (text or "").encode().split()]


def test_near_duplicates_equal_all_pairs(docs, corpus, empty):
    sets = {}
    for i, text, *_ in corpus:
        words = ["".join(c.lower() if c < "\x80" else c for c in w) for w in words_of(text)]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(sets, 2):
            if label[a] != label[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                low = min(label[a], label[b])
                label = {i: low if x in (label[a], label[b]) else x for i, x in label.items()}
                changed = True
    got = near_duplicates(docs).collect()
    assert len(got) == len(corpus)
    for r in got:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), label[r.doc_id], label[r.doc_id] == r.doc_id)
    assert near_duplicates(empty).count() == 0


def test_star_of_copies_is_joined_through_its_centre(spark):
    """Copies that differ too much from each other, each close to one original."""
    base = [f"w{i}" for i in range(200)]
    rows = [(1000, " ".join(base))]
    for i in range(40):
        copy = list(base)
        for k in (i * 4 % 200, (i * 4 + 60) % 200, (i * 4 + 120) % 200, (i * 4 + 33) % 200):
            copy[k] = f"x{i}"
        rows.append((i, " ".join(copy)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_shards_keep_groups_and_balance_bytes(docs, corpus, empty):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    got = assign_shards(docs, "doc_id", F.col("text"), size, 4).collect()
    assert len(got) == len(corpus)
    by_text, slots = defaultdict(set), defaultdict(list)
    for r in got:
        by_text[r.text].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(empty, "doc_id", F.col("text"), size, 4).count() == 0
    loads = Counter()
    for key, shard in schedule([(i, i % 97 + 1) for i in range(5000)], 16).items():
        loads[shard] += key % 97 + 1
    assert max(loads.values()) - min(loads.values()) <= 1


def test_boilerplate_stays_once(spark):
    rows = [(i, f"own {i}\nshared  line\n" + ("rare line" if i < 2 else ""), f"site{i % 5}") for i in range(10)]
    rows += [(20, None, "site1"), (21, "", None), (22, " shared  line ", None), (None, "shared  line\nmore", "site2")]
    got = {r.doc_id: r for r in remove_boilerplate_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(got) == len(rows)
    assert got[0].text == "own 0\nshared  line\nrare line" and got[1].text == "own 1\nrare line"
    assert got[5].text == "own 5\n" and got[22].text == "" and got[20].text is None
    assert got[None].text == "shared  line\nmore" and got[22].n_removed == 1


def test_boilerplate_of_repeated_keys_goes_from_its_own_text(spark):
    rows = [(i, f"own {i}\nshared line", f"site{i}") for i in range(5)] + [(4, "first words\nsecond words", "site4")]
    got = remove_boilerplate_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(r.text for r in got if r.doc_id == 4) == ["first words\nsecond words", "own 4"]


def test_token_counts_match_the_library_and_fill_the_cache(spark, docs, corpus, empty):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = [(900, "a<|endoftext|>b  it's x\x85y ΑΣ é ́z 12345 don't!!", None, None, 0)]
    table = docs.union(spark.createDataFrame(odd, DOCS))
    cache = tempfile.mkdtemp(prefix="contrail-cache-") + "/counts"
    expected = {i: len(tokenizer.encode(text or "", add_special_tokens=False).ids) for i, text, *_ in [*corpus, *odd]}
    for _ in range(2):
        got = count_tokens(table, path, cache).collect()
        assert len(got) == len(corpus) + 1
        assert {r.doc_id: r.n_tokens for r in got} == expected
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.select("content").distinct().count()
    assert count_tokens(empty, path, cache).count() == 0


def test_packing_places_every_unit_once(spark, empty):
    lengths = [5, 0, None, 4096, 4097, 10_000, 300, 512, 513, -1, 5]
    items = spark.createDataFrame(list(enumerate(lengths)) + [(0, 5)], "doc_id long, length long")
    got = pack_sequences(items).collect()
    total, bins = Counter(), defaultdict(list)
    for r in got:
        total[r.doc_id] += r.length
        bins[r.sequence].append(r)
    assert total == {i: max(n or 0, 0) * (2 if i == 0 else 1) for i, n in enumerate(lengths)}
    for placed in bins.values():
        end = 0
        for r in sorted(placed, key=lambda r: (r.offset, r.length)):
            assert r.offset == end
            end += r.length
        assert end <= placed[0].capacity and all(c >= placed[0].capacity or c < end for c in (512, 1024, 2048, 4096))
    rng = random.Random(1)
    many = [rng.randrange(1, 900) for _ in range(3000)]
    filled = {b: c for b, _, c in best_fit(many, (512, 1024, 2048))}
    assert sum(many) / sum(filled.values()) > 0.97
    assert pack_sequences(empty.select("doc_id", F.col("n_chars").alias("length"))).count() == 0


def test_packing_opens_the_capacity_that_remaining_lengths_fill_best():
    capacities = (512, 1024, 2048, 4096)
    placed = best_fit([300] * 9, capacities)
    assert Counter(b for b, *_ in placed) == {0: 3, 1: 3, 2: 3} and {c for *_, c in placed} == {1024}
    # The third bin opens for 1300 + 1000 + 800, but the last two fit better beside the long ones.
    placed = best_fit([3000, 3000, 1300, 1000, 800], capacities)
    assert [c for *_, c in placed] == [4096, 4096, 2048, 4096, 4096]


def test_packing_keeps_large_ids_beside_missing_ones(spark):
    items = spark.createDataFrame([(None, 5), (2**60 + 1, 7)], "doc_id long, length long")
    assert {(r.doc_id, r.length) for r in pack_sequences(items).collect()} == {(None, 5), (2**60 + 1, 7)}


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, (rng.normal(size=8) * rng.uniform(0.1, 3)).tolist()) for i in range(400)]
    vectors += [(400 + i, vectors[7][1]) for i in range(30)] + [(500, None), (501, [1.0, None] * 4), (502, [float("nan")] * 8), (503, [1.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    whole = {i: np.floor(1024 * np.array(v + [0.0] * (8 - len(v)))) for i, v in vectors if v and None not in v and not math.isnan(v[0])}
    expected = set()
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in nearest_by_inner_product(table, F.col("vec_id") % 10 == 0).collect()} == expected
    assert nearest_by_inner_product(table.limit(0), F.lit(True)).count() == 0


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, s, rng.randrange(0, 200)) for i, s in enumerate(["a"] * 900 + ["b"] * 300 + ["c"] * 300 + [None] * 20)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = {r.source: r for r in source_targets(sized).collect()}
    assert sum(t.target for t in targets.values()) == pytest.approx(1.5 * sum(r[2] for r in rows))
    assert all(t.target <= 2 * t.source_size + 1e-6 for t in targets.values())
    taken = Counter()
    first = repetitions(sized, source_targets(sized)).collect()
    for r in first:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - t.target) <= 0.03 * t.target + 200 for s, t in targets.items())
    assert sorted(first, key=str) == sorted(repetitions(sized.repartition(7), source_targets(sized)).collect(), key=str)
    assert repetitions(sized.limit(0), source_targets(sized.limit(0))).count() == 0


def test_mixing_replaces_columns_named_like_its_own(spark):
    rows = [(i, "a", 10, i, "x", 5) for i in range(40)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long, target long, copies string, source_size long")
    mixed = repetitions(sized, source_targets(sized))
    assert mixed.columns == ["doc_id", "source", "size", "source_size", "target", "copies"]
    assert {(r.source_size, r.target) for r in mixed.collect()} == {(400, 600.0)}


def test_quality_counts_and_outliers(spark, empty):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 80) + ".", "en", f"s{i % 2}", 0) for i in range(300)]
    rows += [(1000 + i, " ".join("#" + w + "%&" for w in sentence(rng, 80).split()), "en", "s0", 0) for i in range(10)]
    rows += [(2000, None, None, None, None), (2001, "a b c a b c\nx\nx", "en", None, 0), (2002, "same words here " * 40, "de", "s1", 0)]
    got = {r.doc_id: r for r in rate_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert sum(got[i].kept for i in range(300)) >= 297
    assert not any(got[1000 + i].kept for i in range(10))
    assert (got[2001].n_words, got[2001].word_chars, got[2001].n_dup_lines, got[2001].n_repeat_words) == (8, 8, 1, 6)
    assert got[2002].base_failed and got[2000].base_failed and not got[2000].kept
    assert rate_quality(empty).count() == 0


def test_quality_withstands_groups_of_junk_and_of_copies(spark):
    """Texts full of symbols, made up for the test, fill a third of one group; copies fill most of another."""
    rng = random.Random(8)
    rows = [(i, sentence(rng, 80) + ".", "en", "s", 0) for i in range(300)]
    rows += [(1000 + i, " ".join("#" + w + "%&" for w in sentence(rng, 80).split()), "en", "s", 0) for i in range(150)]
    copied = sentence(rng, 80) + "."
    rows += [(2000 + i, copied if i >= 200 else sentence(rng, 80) + ".", "de", "s", 0) for i in range(1200)]
    kept = {r.doc_id: r.kept for r in rate_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert sum(kept[i] for i in range(300)) >= 297
    assert not any(kept[1000 + i] for i in range(150))
    assert sum(kept[2000 + i] for i in range(1200)) >= 1198


def test_quality_tells_rows_with_shared_and_missing_ids_apart(spark):
    """The texts full of symbols are made up for the test."""
    rng = random.Random(9)
    junk = [" ".join("#" + w + "%&" for w in sentence(rng, 80).split()) for _ in range(2)]
    rows = [(i, sentence(rng, 80) + ".", "en", "s", 0) for i in range(300)]
    rows += [(7, junk[0], "en", "s", 0), (None, junk[1], "en", "s", 0), (None, rows[3][1], "en", "s", 0), rows[5]]
    found = rate_quality(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    assert sorted(r.kept for r in found if r.doc_id == 7) == [False, True]
    assert sorted(r.kept for r in found if r.doc_id is None) == [False, True]
    assert [r.kept for r in found if r.doc_id == 5] == [True, True]


def test_toxicity_learns_stems_and_scores_held_out_texts(spark, empty):
    rng = random.Random(6)
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        rows.append((i, sentence(rng, 30) + (f" zorvak{rng.randrange(9)} {sentence(rng, 5)}" if toxic else ""), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = learn_grammar(labelled.filter("doc_id >= 100"))
    scores = {r.doc_id: r.score for r in score_toxicity(labelled, grammar).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows)
    assert score_toxicity(empty, grammar).count() == 0
    plain = Grammar()
    direct, reported = (plain.score(plain.matches(text)) for text in ("You idiot!", "He said, well, she said idiot"))
    assert 0 < reported < direct <= 1 and plain.score(plain.matches("")) == 0


def test_lone_insult_words_leave_a_text_clean(spark):
    """Sentences made up for the test; the labels know no clean text with such words."""
    insults = "idiot stupid moron loser scum trash clown pathetic".split()
    rows = [(i, "some words " + " and ".join(insults[i % 3 : i % 3 + 5]) if i % 2 else f"plain words {i}", i % 2) for i in range(80)]
    grammar = learn_grammar(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    for g in (Grammar(), grammar):
        for text in ("Please take out the trash.", "A clown at the circus. The clown fell, the clown got up.", "How to kill a process"):
            assert g.score(g.matches(text)) < 0.5
        for text in ("You are trash.", "What a clown you are!", rows[1][1]):
            assert g.score(g.matches(text)) >= 0.5
