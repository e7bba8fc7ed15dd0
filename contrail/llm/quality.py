"""Quality rules: hard limits, then robust multivariate outliers.

Documents that pass the limits are described by a vector of transformed text
statistics. For every language and source, a minimum-covariance-determinant
estimate finds the centre and spread of the bulk of the documents, and
documents at a large Mahalanobis distance from it are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import stored
from contrail.llm.text_arrays import chunks, per_text, split_words
from contrail.session import broadcast_if_small

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# Share of a group's distinct texts that the estimate is made from. Similar junk
# must fill half of a group before it can take the estimate over.
BULK = 0.5
STEPS = 4
# Documents' worth of the pooled estimate mixed into each group's own.
POOLED_WEIGHT = 50.0
# Variance that every statistic has at least, in squared transformed units.
LEAST_VARIANCE = 0.0004
# Median of the chi-square distribution with four degrees of freedom, to
# bring squared distances to its scale, and the largest distance accepted: its
# quantile at 1 - 1e-6, so about one ordinary document in a million is rejected.
CHI_SQUARE_MEDIAN = 3.357
MOST_DISTANCE = 33.38
# Words' worth of the typical share mixed into a document's shares.
PRIOR_WORDS = 50

FEATURES = ["word_length", "symbols", "capitals", "marks"]
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]


def _table(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _table("#*$%&|<>")
_CAPITALS = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_MARKS = _table("!?.,;:'\"()-_/@=+")
# Bytes that begin a character other than white space.
_CHARACTERS = np.array([not 0x80 <= b < 0xC0 and b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        words = split_words(batch.column("text"), keep_case=True)
        h, owner = words.hashes(), words.text_of_word()
        covered = np.zeros(len(h), bool)
        begins = np.flatnonzero(np.arange(len(h)) + 3 <= words.first[owner + 1])
        if len(begins):
            windows = h[begins] + h[begins + 1] * np.uint64(3) + h[begins + 2] * np.uint64(7)
            windows = owner[begins].astype(np.uint64) << np.uint64(54) | windows * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(10)
            order = np.argsort(windows)
            same = np.diff(windows[order]) == 0
            found = begins[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]]
            for k in range(3):
                covered[found + k] = True
        columns = [
            np.diff(words.first), words.count_bytes(_CHARACTERS), words.count_bytes(_SYMBOLS),
            np.array([_repeated_lines(text) for text in batch.column("text").to_pylist()], np.int64),
            per_text(covered, words.first), words.count_bytes(_CAPITALS), words.count_bytes(_MARKS),
        ]
        names = ["doc_id", "lang", "source", "text_hash"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, names), *map(pa.array, columns)], names=[*names, *_COUNTS])


def measure_texts(docs: DataFrame) -> DataFrame:
    """Counts of each whole text: words, characters in words, symbols
    (#*$%&|<>), repeated lines, words inside repeated three-word windows,
    capitals A-Z and punctuation marks."""
    schema = "doc_id long, lang string, source string, text_hash long, " + ", ".join(f"{name} long" for name in _COUNTS)
    return docs.select(F.col("doc_id").cast("long"), "lang", "source", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(_measure, schema)


def _ratios() -> dict[str, tuple[Column, Column, int]]:
    """Per feature: its count, what it is a share of, and the weight of the typical share."""
    characters, words = F.col("word_chars"), F.col("n_words")
    return {
        "word_length": (characters, words, PRIOR_WORDS),
        "symbols": (F.col("n_symbols"), characters, 6 * PRIOR_WORDS),
        "capitals": (F.col("n_capitals"), characters, 6 * PRIOR_WORDS),
        "marks": (F.col("n_marks"), characters, 6 * PRIOR_WORDS),
    }


def _middle(column: Column, share: float = 0.5) -> Column:
    """Percentile of values rounded to 1/2000; so few distinct values make it exact and cheap."""
    return F.percentile(F.round(column * 2000), F.lit(share)) / 2000


def _lookup(rows: DataFrame, table: DataFrame, groups: int, *keys: str) -> DataFrame:
    """Join a table with one row for each of ``groups`` groups; null keys match each other, and no row is lost."""
    table = table.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in table.columns if c not in keys])
    match = [rows[k].eqNullSafe(table[f"_{k}"]) for k in keys]
    return rows.join(broadcast_if_small(table, groups), match, "left").drop(*[f"_{k}" for k in keys])


def _typical_shares(texts: DataFrame) -> DataFrame:
    """Median of every share by language."""
    return texts.groupBy("lang").agg(
        *[_middle(k / of).alias(f"typical_{name}") for name, (k, of, _) in _ratios().items()]
    )


def _features(texts: DataFrame, typical: DataFrame, groups: int, *kept: str) -> DataFrame:
    """The columns ``kept`` and the transformed statistics.

    Shares are drawn towards the language's median share, the more the
    shorter the text, so that chance in short texts doesn't look unusual.
    """
    ratios = _ratios()
    drawn = {name: (k + weight * F.col(f"typical_{name}")) / (of + weight) for name, (k, of, weight) in ratios.items()}
    return _lookup(texts, typical, groups, "lang").select(
        *kept, F.log(drawn.pop("word_length")).alias("word_length"),
        *[F.sqrt(share).alias(name) for name, share in drawn.items()],
    )


def _distance() -> Column:
    """Squared Mahalanobis distance from ``centre`` under ``inverse``."""
    away = [F.col(name) - F.col("centre")[i] for i, name in enumerate(FEATURES)]
    size = len(FEATURES)
    return sum(F.col("inverse")[i * size + j] * away[i] * away[j] for i in range(size) for j in range(size))


def _fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance of groups, from their own and their language's moments."""
    size = len(FEATURES)

    def moments(rows: pd.DataFrame, name: str) -> tuple[np.ndarray, np.ndarray]:
        mean = np.stack(rows[f"{name}_mean"].to_numpy())
        square = np.stack(rows[f"{name}_square"].to_numpy()).reshape(-1, size, size)
        return mean, square - mean[:, :, None] * mean[:, None, :]

    for rows in batches:
        if rows.empty:
            continue
        (mean, cov), (mean_all, cov_all) = moments(rows, "own"), moments(rows, "all")
        own = (rows["n"] / (rows["n"] + POOLED_WEIGHT)).to_numpy()[:, None]
        spread = own[..., None] * cov + (1 - own[..., None]) * cov_all + LEAST_VARIANCE * np.eye(size)
        yield rows[["lang", "source"]].assign(
            centre=list(own * mean + (1 - own) * mean_all), inverse=list(np.linalg.inv(spread).reshape(len(rows), -1))
        )


def bulk_estimates(points: DataFrame, groups: int) -> DataFrame:
    """``lang, source, centre, inverse``: the estimate of every group of ``points``.

    Starts from medians and quartiles. Each step then keeps the ``BULK`` of a
    group's documents nearest to its centre and takes their mean and
    covariance, which never raises the covariance determinant. Groups with
    few documents lean on their language's bulk.
    """
    size = len(FEATURES)
    quartile = [(_middle(F.col(f), 0.75) - _middle(F.col(f), 0.25)) / 1.349 for f in FEATURES]
    zero = F.lit(0.0)
    start = points.groupBy("lang").agg(
        F.array(*[_middle(F.col(f)) for f in FEATURES]).alias("centre"),
        F.array(*[
            1 / (quartile[i] * quartile[i] + LEAST_VARIANCE) if i == j else zero for i in range(size) for j in range(size)
        ]).alias("inverse"),
    )
    estimates = stored(_lookup(points.select("lang", "source").distinct(), start, groups, "lang"), "estimates")
    own_mean = F.array(*[F.avg(f) for f in FEATURES])
    own_square = F.array(*[F.avg(F.col(a) * F.col(b)) for a in FEATURES for b in FEATURES])
    for _ in range(STEPS):
        placed = _lookup(points, estimates, groups, "lang", "source").withColumn("level", F.round(50 * F.log(_distance() + 1e-9)))
        limits = placed.groupBy("lang", "source").agg(F.percentile("level", F.lit(BULK)).alias("limit"))
        bulk = _lookup(placed, limits, groups, "lang", "source").filter("level <= limit")
        own = bulk.groupBy("lang", "source").agg(
            F.count("*").alias("n"), own_mean.alias("own_mean"), own_square.alias("own_square")
        )

        def pooled(name: str, length: int) -> Column:
            return F.array(*[F.sum(F.col("n") * F.col(name)[i]) / F.sum("n") for i in range(length)])

        language = own.groupBy("lang").agg(
            pooled("own_mean", size).alias("all_mean"), pooled("own_square", size * size).alias("all_square")
        )
        estimates = stored(
            _lookup(own, language, groups, "lang")
            .mapInPandas(_fit, "lang string, source string, centre array<double>, inverse array<double>"),
            "estimates",
        )
    return estimates


def rate_quality(docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed``, ``distance`` and ``kept`` for each row of ``docs``.

    ``docs`` has ``doc_id, lang, source, text``. A document fails the limits
    with under 50 words, or if over half its words lie in three-word windows
    that occur twice or more; its ``distance`` is null. The others are kept
    unless their squared distance, scaled so that the median of the group's
    distinct texts is at most that of a chi-square distribution, is over
    ``MOST_DISTANCE``. A null text is
    empty, a null language or source is a group like any other, and repeated
    rows are rated alike. However many copies a text has in a group, it counts
    once in the estimate.
    """
    measured = stored(
        measure_texts(docs).withColumn(
            "base_failed",
            (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
        ),
        "text-measures",
    )
    groups = measured.select("lang", "source").distinct().count()
    passed = measured.filter("not base_failed")
    texts = stored(passed.dropDuplicates(["lang", "source", "text_hash"]), "distinct-texts")
    typical = stored(_typical_shares(texts), "typical-shares")
    points = stored(_features(texts, typical, groups, "lang", "source"), "features")
    estimates = bulk_estimates(points, groups)

    def placed(rows: DataFrame) -> DataFrame:
        return _lookup(rows, estimates, groups, "lang", "source").withColumn("raw", _distance())

    middle = stored(
        placed(points).groupBy("lang", "source")
        .agg(F.percentile(F.round(50 * F.log(F.col("raw") + 1e-9)), F.lit(0.5)).alias("middle")),
        "middle-distances",
    )
    scale = F.least(F.lit(1.0), CHI_SQUARE_MEDIAN / F.exp(F.col("middle") / 50))
    names = [name for name in measured.columns if name != "text_hash"]
    # A row's own counts and group decide, so rows that share an id or lack one are told apart.
    rows = _lookup(placed(_features(measured, typical, groups, *names)), middle, groups, "lang", "source")
    return rows.withColumn("distance", F.when(~F.col("base_failed"), F.col("raw") * scale)).select(
        *names, "distance", (~F.col("base_failed") & F.coalesce(F.col("distance") <= MOST_DISTANCE, F.lit(True))).alias("kept")
    )
