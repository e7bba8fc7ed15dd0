"""Mix sources to target weights by repeating and thinning documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import stored, with_position
from contrail.session import broadcast_if_small

SEEDS = 32


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``source, source_size, target`` for each source of ``sizes(source, size)``.

    Sources in code-point order, null last, take the ``weights`` in turn and
    divide ``share`` times the total size. A target stops at ``most`` times
    its source's size; what it leaves is divided among the others by weight
    until no target is above its limit.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_position(totals, F.col("source").asc_nulls_last())
    turn = F.pmod("position", F.lit(len(weights))).cast("int")
    weighted = stored(
        ranked.select("source", "source_size", F.array(*map(F.lit, weights))[turn].cast("double").alias("weight")),
        "source-weights",
    )
    limit = F.col("source_size") * F.lit(float(most))
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= limit
        total, used, open_weight = weighted.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)),
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)),
        ).first()
        raised = (share * total - used) / open_weight if open_weight else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return weighted.select(
        "source", "source_size", F.least(limit, F.col("weight") * F.lit(level)).alias("target")
    )


def repetitions(docs: DataFrame, targets: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs(doc_id, source, size)`` with ``source_size, target, copies``.

    A source's repetition rate is its target over its size. Each document is
    taken floor(rate) times, and once more if a uniform number hashed from
    its ``key`` and a seed is under the rate's fraction. Of ``SEEDS``
    seeds, each source uses the one whose extra copies come nearest to what
    the target still lacks. A source without words has rate 0. Rows of a
    source with the same ``key`` get the same number of copies. Further
    columns of ``docs`` are passed on, but for those named like the added ones.
    """
    docs = docs.drop("source_size", "target", "copies")

    def with_rates(rows: DataFrame, lookup: DataFrame) -> DataFrame:
        named = lookup.withColumnRenamed("source", "_source")
        return rows.join(named, rows["source"].eqNullSafe(named["_source"]), "left").drop("_source")

    def draw(seed) -> F.Column:
        return F.pmod(F.xxhash64(seed, F.col(key)), F.lit(1 << 40)) / F.lit(float(1 << 40))

    sources = targets.count()
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = targets.withColumns({"_whole": F.floor(rate), "_part": rate - F.floor(rate)})
    tried = with_rates(docs, broadcast_if_small(rates, sources)).groupBy("source").agg(
        F.first("_part").alias("_part"), F.first("source_size").alias("source_size"),
        *[F.sum(F.when(draw(F.lit(k)) < F.col("_part"), F.col("size")).otherwise(0)).alias(f"_{k}") for k in range(SEEDS)],
    )
    misses = F.array(*[
        F.struct(F.abs(F.col(f"_{k}") - F.col("_part") * F.col("source_size")).alias("miss"), F.lit(k).alias("seed"))
        for k in range(SEEDS)
    ])
    seeds = stored(tried.select(F.col("source").alias("_of"), F.array_min(misses)["seed"].alias("_seed")), "mix-seeds")
    chosen = rates.join(seeds, F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of")
    copies = F.col("_whole") + (draw(F.col("_seed")) < F.col("_part")).cast("long")
    return with_rates(docs, broadcast_if_small(chosen, sources)).select(
        *docs.columns, "source_size", "target", copies.alias("copies")
    )
