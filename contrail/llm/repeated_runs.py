"""Runs: stretches of a text that repeat the same words with a fixed period.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, at least two periods and ``SHORTEST_RUN`` words long, that no neighbouring
word extends. Looping generators and broken scrapers write such text.

Periods are searched by octave: from 1, from 2 to 3, from 4 to 7 and so on. A
text is cut into overlapping tiles whose length grows with the octave, so that
even one huge text is shared by many tasks. Inside a tile, boundaries lie as far
apart as the octave's shortest period. A run always spans a boundary together
with the word one period later, so comparing the text with itself from each
boundary, forwards and backwards, finds a fragment of every run. Fragments of
the same text and period are then joined to whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.tables import stored
from contrail.llm.text_arrays import chunks, mix, split_words
from contrail.session import BROADCAST_ROW_LIMIT

SHORTEST_RUN = 12
# Words of a tile. Tiles of long periods are longer: four times the shortest period.
TILE_WORDS = 1 << 16

TEXT = ["doc", "text_hash"]
FRAGMENT = [*TEXT, "period", "start", "stop"]
FRAGMENTS = ", ".join(f"{name} long" for name in FRAGMENT)
RUN = "struct<start:long,length:long,period:long>"


_BASE = np.uint64(0xD6E8FEB86659FD93)


class Stretch:
    """Consecutive words, given by their hashes, that can be compared at any two places."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.powers = np.ones(len(words) + 1, np.uint64)
        np.multiply.accumulate(np.full(len(words), _BASE), out=self.powers[1:])
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self.powers[:-1], out=self.sums[1:])

    def equal_length(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on, up to ``most``; with ``back``, those before them.

        These are the values of a Z-function at a boundary, for many boundaries
        and periods at once: each length is built up from its highest bit by
        comparing hashes of ever shorter stretches.
        """
        length = np.zeros(len(a), np.int64)
        step = 1 << int(most.max(initial=0)).bit_length() >> 1
        while step:
            fits = np.flatnonzero(length + step <= most)
            shift = -length[fits] - step if back else length[fits]
            low_a, low_b = a[fits] + shift, b[fits] + shift
            hash_a = self.sums[low_a + step] - self.sums[low_a]
            hash_b = self.sums[low_b + step] - self.sums[low_b]
            length[fits[hash_a * self.powers[low_b - low_a] == hash_b]] += step
            step >>= 1
        return length

    def repeats(self, octave: int, low: int = 0, high: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``period, start, stop`` of stretches whose words equal those one period later.

        Boundaries are the multiples of the octave's shortest period from ``low``
        up to ``high``. Stretches end where the words do; pieces that touch are joined.
        """
        space, words = 1 << octave, self.words
        blocks = -(-len(words) // space)
        padded = np.zeros(blocks * space, np.uint64)
        padded[: len(words)] = words
        padded = padded.reshape(blocks, space)
        high = blocks if high is None else -(-high // space)
        first = low // space
        row, offset = np.nonzero(padded[first + 1 : high + 1] == padded[first:high, :1][: max(blocks - first - 1, 0)])
        begin, period = (row + first) * space, offset + space
        real = begin + period < len(words)
        begin, period = begin[real], period[real]
        ahead = self.equal_length(begin, begin + period, np.minimum(space, len(words) - begin - period))
        behind = self.equal_length(begin, begin + period, np.minimum(space, begin), back=True)
        order = np.lexsort((begin, period))
        period, start, stop = period[order], (begin - behind)[order], (begin + ahead)[order]
        fresh = np.ones(len(period), bool)
        fresh[1:] = (period[1:] != period[:-1]) | (start[1:] > stop[:-1])
        last = np.roll(fresh, -1)
        return period[fresh], start[fresh], stop[last]


def octaves(words: int) -> range:
    """Octaves that hold a period of a run in a text of so many words."""
    return range((words // 2).bit_length())


def _tiles(batches: Iterator[pa.RecordBatch], tile_words: int) -> Iterator[pa.RecordBatch]:
    """Word hashes of the tiles of every text that is longer than a tile."""
    names = [*TEXT, "octave", "first", "low", "high", "words"]
    for batch in chunks(batches):
        split = split_words(batch.column("text"), keep_case=True)
        hashes = split.hashes()
        for row in range(batch.num_rows):
            words = hashes[split.first[row] : split.first[row + 1]]
            if len(words) <= tile_words:
                continue
            for octave in octaves(len(words)):
                space = 1 << octave
                core = max(-(-tile_words // space), 4) * space
                for low in range(0, len(words), core):
                    first = max(low - space, 0)
                    tile = pa.array([words[first : low + core + 3 * space].tobytes()])
                    place = [pa.array([value], pa.int64()) for value in (octave, first, low, low + core)]
                    yield pa.RecordBatch.from_arrays([*(batch.column(key).slice(row, 1) for key in TEXT), *place, tile], names)


def _solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile in batch.to_pylist():
            words, first = Stretch(np.frombuffer(tile["words"], np.uint64)), tile["first"]
            period, start, stop = words.repeats(tile["octave"], tile["low"] - first, tile["high"] - first)
            keys = [pa.array([tile[key]] * len(period), pa.int64()) for key in TEXT]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, (period, start + first, stop + first))], FRAGMENT)


def _solve_short(batches: Iterator[pa.RecordBatch], tile_words: int) -> Iterator[pa.RecordBatch]:
    """Fragments of texts that fit in one tile.

    Neighbouring texts share a tile. A word of its own between them, which equals
    no other, keeps their runs apart.
    """
    for batch in chunks(batches):
        split = split_words(batch.column("text"), keep_case=True)
        sizes = np.diff(split.first)
        sizes = np.where(sizes > tile_words, 0, sizes)
        begins = np.concatenate([[0], np.cumsum(sizes + 1)])
        words = mix(np.arange(begins[-1], dtype=np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        text = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        words[begins[text] + place] = split.hashes()[split.first[text] + place]
        joined = Stretch(words)
        for octave in octaves(int(sizes.max(initial=0))):
            period, start, stop = joined.repeats(octave)
            whole = stop - start >= np.maximum(period, SHORTEST_RUN - period)
            period, start, stop = period[whole], start[whole], stop[whole]
            owner = np.searchsorted(begins, start, side="right") - 1
            keys = [batch.column(key).take(pa.array(owner)) for key in TEXT]
            found = [pa.array(values) for values in (period, start - begins[owner], stop - begins[owner])]
            yield pa.RecordBatch.from_arrays([*keys, *found], FRAGMENT)


def find_runs(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """``doc, text_hash, n_runs, runs`` for each text of ``docs(doc, text_hash, text)`` that has runs.

    ``runs`` holds start (a word's number from 0), length and smallest period,
    ordered by start and period.
    """
    # A text has at most one word for every two bytes, so these can't be longer than a tile.
    longer = docs.filter(F.octet_length("text") >= 2 * tile_words)
    tiles = longer.mapInArrow(
        lambda batches: _tiles(batches, tile_words),
        "doc long, text_hash long, octave long, first long, low long, high long, words binary",
    )
    spread = tiles.repartition("doc", "text_hash", "octave", "low").mapInArrow(_solve_tiles, FRAGMENTS)
    short = docs.mapInArrow(lambda batches: _solve_short(batches, tile_words), FRAGMENTS)
    found = stored(short.union(spread), "run-fragments").distinct()

    along = Window.partitionBy(*TEXT, "period").orderBy("start", "stop")
    reached = F.max("stop").over(along.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce((F.col("start") > reached).cast("int"), F.lit(1))
    joined = (
        found.withColumn("fresh", fresh)
        .withColumn("part", F.sum("fresh").over(along.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*TEXT, "period", "part").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .filter((F.col("stop") - F.col("start")) >= F.greatest("period", F.lit(SHORTEST_RUN) - F.col("period")))
    )
    length = F.col("stop") - F.col("start") + F.col("period")
    # A run also repeats with multiples of its period, over the same words.
    smallest = joined.groupBy(*TEXT, "start", length.alias("length")).agg(F.min("period").alias("period"))
    order = F.struct("start", "period", "length")
    return smallest.groupBy(*TEXT).agg(F.count("*").alias("n_runs"), F.array_sort(F.collect_list(order)).alias("runs")).select(
        *TEXT, "n_runs", F.transform("runs", lambda r: F.struct(r["start"], r["length"], r["period"])).cast(f"array<{RUN}>").alias("runs")
    )


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        texts = []
        for text, runs in zip(batch.column("text"), batch.column("runs")):
            words = (text.as_py() or "").encode().split()
            if runs.is_valid and len(runs):
                edges = np.zeros(len(words) + 1, np.int64)
                found = runs.values
                start, length, period = (found.field(name).to_numpy() for name in ("start", "length", "period"))
                np.add.at(edges, start + period, 1)
                np.add.at(edges, start + length, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            texts.append(b" ".join(words).decode())
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pa.array(texts, pa.string()))


def collapse_runs(docs: DataFrame, id: str = "doc_id", text: str = "text", tile_words: int = TILE_WORDS) -> DataFrame:
    """``id, n_runs, runs, text`` for every row of ``docs``: its runs, and its text with each run cut to one period.

    ``id`` is a whole number and may be missing or repeated; rows are told apart
    by their texts. A word stays unless some run holds it after its first period.
    The words that stay are joined by single spaces. A missing text counts as
    empty and gives an empty text without runs.
    """
    rows = docs.select(F.col(id).cast("long").alias("doc"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    runs = stored(find_runs(rows, tile_words), "runs")
    size = runs.agg(F.count("*").alias("texts"), F.coalesce(F.sum("n_runs"), F.lit(0)).alias("runs")).first()
    if size["texts"] + size["runs"] <= BROADCAST_ROW_LIMIT:
        runs = F.broadcast(runs)
    same = rows["doc"].eqNullSafe(runs["doc"]) & (rows["text_hash"] == runs["text_hash"])
    paired = rows.join(runs, same, "left").select(
        rows["doc"].alias(id), F.coalesce("n_runs", F.lit(0)).cast("long").alias("n_runs"),
        F.coalesce("runs", F.array().cast(f"array<{RUN}>")).alias("runs"), "text",
    )
    return paired.mapInArrow(_collapse, f"{id} long, n_runs long, runs array<{RUN}>, text string")
