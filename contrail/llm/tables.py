"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.session import scratch_path

# Words are runs of characters other than space, tab, line feed, vertical
# tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage: later steps survive lost executors without
    repeating the work, and read only the columns that they need.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def with_position(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``position``, each row's 0-based place in the given order.

    Rows are range-partitioned, numbered inside their partition and shifted
    by the counts of the partitions before it, so no task sees all rows.
    Rows that tie in the order are placed arbitrarily among themselves.
    """
    parts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = df.repartitionByRange(int(parts), *order).withColumn("_part", F.spark_partition_id())
    ranged = stored(ranged, "positions")
    return numbered(ranged, "_part", [], list(order), "position").drop("_part")


def numbered(df: DataFrame, bucket: str, within: list[str], order: list[Column], name: str) -> DataFrame:
    """Number rows from 0 without gaps inside every ``within`` group.

    Rows are ranked inside (``within``, ``bucket``) and shifted by the sizes
    of the group's earlier buckets. The table of sizes has one row per group
    and bucket, so callers keep the number of both fixed.
    """
    from pyspark.sql import Window

    keys = [*within, bucket]
    sizes = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*within).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_rank", rank)
        .join(F.broadcast(shifts), keys)
        .withColumn(name, (F.col("_before") + F.col("_rank") - 1).cast("long"))
        .drop("_before", "_rank")
    )
