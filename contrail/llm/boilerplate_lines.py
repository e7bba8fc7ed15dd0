"""Removal of lines that recur across many sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import stored
from contrail.session import broadcast_if_small

SKETCH_LG_K = 12


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def remove_boilerplate_lines(docs: DataFrame, min_sites: int = 3, site: str = "source") -> DataFrame:
    """Replace ``text`` by the text without boilerplate, and add ``n_lines`` and ``n_removed``.

    A line is boilerplate when it occurs on ``min_sites`` sites or more. It
    stays where it occurs first, by ``doc_id`` and then by place, and goes
    everywhere else, so no content is lost from the corpus. Lines are
    compared without surrounding blanks; lines without a word always stay.

    Sites are counted by HyperLogLog sketches, which merge during the
    aggregation however frequent a line is. Where the estimate is within a
    tenth of ``min_sites`` (at least one site), the sites are counted exactly.

    A null text stays null, with 0 lines. A null site counts as one site.
    Every row is kept, even if no line of it remains. Repeated rows are
    treated alike; rows that share a ``doc_id`` but not the text each lose
    their own lines only. Rows without a ``doc_id`` count for sites but keep
    their lines. Input columns named ``n_lines`` or ``n_removed`` are replaced.
    """
    lines = stored(
        docs.select(
            "doc_id", F.xxhash64("text").alias("_text_hash"), F.xxhash64(site).alias("site"),
            F.posexplode(_lines(F.col("text"))).alias("place", "line"),
        )
        .select("doc_id", "_text_hash", "site", "place", F.trim(F.regexp_replace("line", r"^[\x09-\x0D ]+|[\x09-\x0D ]+$", "")).alias("line"))
        .filter("line <> ''").select("doc_id", "_text_hash", "site", "place", F.xxhash64("line").alias("line")),
        "lines",
    )
    spread = stored(
        lines.groupBy("line").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LG_K))).alias("sites"),
            F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "place"))).alias("first"),
        ).filter(F.col("sites") >= 0.9 * min_sites - 1),
        "line-sites",
    )
    margin = max(1, -(-min_sites // 10))
    near = spread.filter(F.abs(F.col("sites") - min_sites) <= margin).select("line")
    exact = (
        lines.join(broadcast_if_small(near, near.count()), "line").select("line", "site").distinct()
        .groupBy("line").agg(F.count("*").alias("exact_sites"))
    )
    boilerplate = stored(
        spread.join(exact, "line", "left").filter(F.coalesce("exact_sites", "sites") >= min_sites).select("line", "first"),
        "boilerplate",
    )
    removed = stored(
        lines.join(broadcast_if_small(boilerplate, boilerplate.count()), "line")
        .filter(F.struct("doc_id", "place") != F.col("first"))
        .groupBy("doc_id", "_text_hash").agg(F.collect_set("place").alias("_removed")),
        "removed-lines",
    )
    n_removed = removed.agg(F.coalesce(F.sum(F.size("_removed")), F.lit(0))).first()[0]
    kept = F.filter(_lines(F.col("text")), lambda line, place: ~F.array_contains("_removed", place))
    return (
        docs.drop("n_lines", "n_removed").withColumn("_text_hash", F.xxhash64("text"))
        .join(broadcast_if_small(removed, n_removed), ["doc_id", "_text_hash"], "left")
        .withColumns({
            "n_lines": F.coalesce(F.size(_lines(F.col("text"))), F.lit(0)).cast("long"),
            "n_removed": F.coalesce(F.size("_removed"), F.lit(0)).cast("long"),
            "text": F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
        })
        .drop("_removed", "_text_hash")
    )
