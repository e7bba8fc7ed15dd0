"""Balanced shards by longest-processing-time scheduling.

Rows that belong together form groups. Groups are taken by falling size and
each goes to the shard with the least bytes so far, held in a heap. Only a
bounded number of units is scheduled: a group with at least one part in
``UNITS_PER_SHARD * shards`` of all bytes is a unit of its own, and smaller
groups are bundled by their hash into as many units. Small tables are thus
scheduled group by group, and the driver never holds more than
``2 * UNITS_PER_SHARD * shards`` units however large the table is.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import numbered, stored

UNITS_PER_SHARD = 4096
SLOT_BUCKETS = 1024


def schedule(units: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of each (key, size) unit: largest first, least-loaded shard first."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for key, size in sorted(units, key=lambda unit: (-unit[1], unit[0])):
        load, shard = heapq.heappop(loads)
        placed[key] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def assign_shards(df: DataFrame, row_id: str, group: Column, size: Column, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row of ``df``.

    Rows with equal ``group`` (nulls count as equal) share a shard, and the
    shards' total ``size`` is as equal as whole groups allow; one huge group
    can still outweigh the others. ``slot`` numbers a shard's rows from 0
    without gaps. Sizes must not be null or negative. Input columns named
    ``shard``, ``slot`` or with a leading underscore are replaced. An empty
    table gives an empty result; repeated rows get slots of their own.
    """
    spark = df.sparkSession
    units = UNITS_PER_SHARD * shards
    rows = df.withColumns({"_group": F.xxhash64(group), "_size": size.cast("long")}).drop("shard", "slot")
    rows = stored(rows, "shard-rows")
    total = rows.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    bundle = F.pmod("_group", F.lit(units))
    sized = (
        rows.groupBy("_group").agg(F.sum("_size").alias("_size"))
        .withColumn("_own", F.col("_size").cast("decimal(38,0)") * units >= F.lit(total))
        .groupBy("_own", F.when(F.col("_own"), F.col("_group")).otherwise(bundle).alias("_unit"))
        .agg(F.sum("_size").alias("_size"))
        .collect()
    )
    placed = schedule([((not r._own, r._unit), r._size) for r in sized], shards)

    def lookup(bundled: bool, key: str, value: str) -> DataFrame:
        found = [(unit, shard) for (kind, unit), shard in placed.items() if kind == bundled]
        frame = pd.DataFrame(found, columns=[key, value]).astype("int64")
        return F.broadcast(spark.createDataFrame(frame, f"{key} long, {value} long"))

    sharded = (
        rows.withColumn("_bundle", bundle)
        .join(lookup(False, "_group", "_alone"), "_group", "left")
        .join(lookup(True, "_bundle", "_shared"), "_bundle", "left")
        .withColumn("shard", F.coalesce("_alone", "_shared").cast("int"))
        .withColumn("_bucket", F.pmod(F.xxhash64(row_id), F.lit(SLOT_BUCKETS)))
    )
    slotted = numbered(sharded, "_bucket", ["shard"], [F.col(row_id)], "slot")
    return slotted.drop("_group", "_size", "_bundle", "_alone", "_shared", "_bucket")
