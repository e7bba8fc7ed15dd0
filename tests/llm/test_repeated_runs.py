"""Runs against a search that compares every period word by word.

The texts are made up: few different words, so that they repeat often.
"""

import random

import pytest

from contrail.llm.queries import run_digests
from contrail.llm.repeated_runs import SHORTEST_RUN, collapse_runs


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if stop > start and length >= max(SHORTEST_RUN, 2 * period):
                found.setdefault((start, length), period)
            start = max(stop, start + 1)
    return sorted((start, period, length) for (start, length), period in found.items())


def collapsed(words):
    dropped = {i for start, period, length in all_runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    made = []
    for i in range(250):
        n, kinds = rng.choice([3, 20, 60, 300]), rng.choice([1, 2, 3, 40])
        words = [f"w{rng.randrange(kinds)}" for _ in range(n)]
        if i % 2:
            begin = rng.randrange(n)
            period = 1 + rng.randrange(max(1, (n - begin) // 2))
            words = [words[j if j < begin else begin + (j - begin) % period] for j in range(n)]
        made.append("  ".join(words))
    return [*made, "", " \n ", None, "W w " * 10, "é\xa0é é\xa0é " * 9]


@pytest.mark.parametrize("tile_words", [7, 32, 1 << 16])
def test_runs_equal_a_search_of_all_periods(spark, texts, tile_words):
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[5]), (7, texts[9])]
    docs = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, runs string").repartition(3)
    result = collapse_runs(docs, tile_words=tile_words).collect()
    got = sorted((str(r.doc_id), [(s.start, s.period, s.length) for s in r.runs], r.text) for r in result)
    split = [(i, [w.decode() for w in (text or "").encode().split()]) for i, text in rows]
    assert got == sorted((str(i), all_runs(words), collapsed(words)) for i, words in split)
    assert all(r.n_runs == len(r.runs) for r in result)


def test_longest_run_prefers_the_first(spark):
    text = "a b " * 8 + "end " + "c d " * 8
    row = run_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 16, 2, 8000)


def test_no_documents(spark):
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []
