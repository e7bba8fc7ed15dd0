"""Flight records that later deliveries correct, with every replaced version.

``records`` holds the current records by month. A delivery writes new files for the
months that it changes and for no others. ``replaced`` holds the versions that it
replaced. Files are never changed: the small table ``log`` says for each month which
delivery's files are current, and is written last. A run that stops before that
leaves the history as it was, and can be repeated.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.session import path_exists, written

KEY = "record_id"


def month_of() -> Column:
    """The month that a record is stored under; missing parts are written as ``-``."""
    return F.concat_ws("_", F.coalesce("Year", F.lit("-")), F.coalesce("Month", F.lit("-")))


def any_of(conditions: list[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def by_month(rows: DataFrame) -> DataFrame:
    """The rows dealt out by month, each month in eight parts by key."""
    return rows.withColumn("part", F.pmod(F.xxhash64(KEY), F.lit(8))).repartition("stored_month", "part")


@dataclass
class RecordHistory:
    """The history in folder ``path`` of records with the columns ``schema``, among them
    ``record_id``, ``Year`` and ``Month``."""

    spark: SparkSession
    path: str
    schema: StructType

    def _files(self) -> dict[str, list[str]]:
        """Months by the batch that holds their current records; as many entries as there are months."""
        if not path_exists(self.spark, f"{self.path}/log"):
            return {}
        log = self.spark.read.parquet(f"{self.path}/log")
        found: dict[str, list[str]] = {}
        for row in log.groupBy("stored_month").agg(F.max_by("batch", "delivery").alias("batch")).collect():
            found.setdefault(row["batch"], []).append(row["stored_month"])
        return found

    def _stored(self, table: str, extra: str) -> DataFrame:
        schema = StructType([*self.schema.fields, *StructType.fromDDL(extra).fields])
        path = f"{self.path}/{table}"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def current(self) -> DataFrame:
        """The current version of every record, with ``from_delivery``, the delivery that brought it."""
        rows = self._stored("records", "from_delivery int, batch string, stored_month string")
        used = [(F.col("batch") == batch) & F.col("stored_month").isin(months) for batch, months in self._files().items()]
        return rows.filter(any_of(used)).drop("batch")

    def replaced(self) -> DataFrame:
        """Every replaced version, with ``from_delivery`` and ``to_delivery``, the one that replaced it."""
        rows = self._stored("replaced", "from_delivery int, to_delivery int, batch string")
        log = f"{self.path}/log"
        if not path_exists(self.spark, log):
            return rows.drop("batch")
        # One entry per delivery.
        done = self.spark.read.parquet(log).select("batch").distinct()
        return rows.join(F.broadcast(done), "batch", "left_semi").drop("batch")

    def apply(self, delivered: DataFrame, delivery: int) -> int:
        """Put the records of ``delivered`` in place of their current versions; returns how many changed.

        Copies of a record count once. A record that equals its current version
        changes nothing, and records that the delivery lacks stay as they are.
        Deliveries are applied in the order of their numbers.
        """
        names = self.schema.names
        if not self._files():
            return self._start(delivered, delivery)
        new = delivered.select(*names).dropDuplicates([KEY]).withColumn("stored_month", month_of())
        current = self.current()
        # Only keys are compared with all months; whole records are read from those that hold delivered ones.
        met = current.select(KEY, "stored_month").join(delivered.select(KEY), KEY, "left_semi").select("stored_month").distinct()
        near = current.filter(F.col("stored_month").isin([row["stored_month"] for row in met.collect()]))
        old = near.select(F.struct(*names, "from_delivery", "stored_month").alias("old"))
        differs = any_of([~F.col(name).eqNullSafe(F.col(f"old.{name}")) for name in names])
        changes = new.join(old, F.col(KEY) == F.col(f"old.{KEY}"), "left").filter(F.col("old").isNull() | differs)
        changes = written(changes, "changed-records")
        changed = changes.count()
        if not changed:
            return 0
        # A correction may also move a record to another month.
        touched = changes.select(F.explode(F.array_distinct(F.array("stored_month", F.coalesce("old.stored_month", "stored_month")))).alias("stored_month"))
        months = [row["stored_month"] for row in touched.distinct().collect()]
        batch = uuid.uuid4().hex
        kept = current.filter(F.col("stored_month").isin(months)).join(changes.select(KEY), KEY, "left_anti")
        rows = kept.select(*names, "from_delivery", "stored_month").union(
            changes.select(*names, F.lit(delivery).alias("from_delivery"), "stored_month")
        )
        self._store(by_month(rows), batch)
        changes.filter("old is not null").select(
            *[F.col(f"old.{name}").alias(name) for name in names], "old.from_delivery", F.lit(delivery).alias("to_delivery"), F.lit(batch).alias("batch")
        ).write.mode("append").partitionBy("batch").parquet(f"{self.path}/replaced")
        self._list(delivery, months, batch)
        return changed

    def _start(self, delivered: DataFrame, delivery: int) -> int:
        """Store the first delivery. Its records are dealt out once, to their months, and written once."""
        batch = uuid.uuid4().hex
        rows = by_month(delivered.select(*self.schema.names, F.lit(delivery).alias("from_delivery"), month_of().alias("stored_month")))
        self._store(rows.dropDuplicates(["stored_month", "part", KEY]), batch)
        stored = self._stored("records", "from_delivery int, batch string, stored_month string").filter(F.col("batch") == batch)
        months = {row["stored_month"]: row["count"] for row in stored.groupBy("stored_month").count().collect()}
        if months:
            self._list(delivery, list(months), batch)
        return sum(months.values())

    def _store(self, rows: DataFrame, batch: str) -> None:
        rows.drop("part").withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("batch", "stored_month").parquet(f"{self.path}/records")

    def _list(self, delivery: int, months: list[str], batch: str) -> None:
        log = self.spark.createDataFrame([(delivery, month, batch) for month in months], "delivery int, stored_month string, batch string")
        log.coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def versions(self) -> DataFrame:
        """All versions of all records; ``to_delivery`` is null for the current ones."""
        current = self.current().select(*self.schema.names, "from_delivery", F.lit(None).cast("int").alias("to_delivery"))
        return current.unionByName(self.replaced())
