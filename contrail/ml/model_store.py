"""Saved models in numbered versions, with a record of which ones are in use.

A store is a folder. Each version has a folder of its own with the model and the
rows that it was trained on, so that a later version can be trained on these and
more. Two small tables are only ever added to: ``versions`` lists the folders, and
``choices`` the version chosen for each kind of model. A version counts once it is
listed, so a run that stops half-way leaves the store as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from contrail.ml.delay_model import DelayModel
from contrail.session import path_exists


@dataclass
class ModelStore:
    spark: SparkSession
    path: str

    def _rows(self, table: str) -> DataFrame | None:
        path = f"{self.path}/{table}"
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def _last(self, table: str, column: str) -> int:
        rows = self._rows(table)
        return (rows.agg(F.max(column)).first()[0] or 0) if rows is not None else 0

    def _add(self, table: str, rows: DataFrame) -> None:
        rows.withColumn("added_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self.path}/{table}")

    def new_folder(self) -> str:
        """An unused folder of the store, for what a new version holds."""
        return f"{self.path}/{uuid.uuid4().hex}"

    def add(self, folder: str, learned_until: str | None = None) -> int:
        """List ``folder``, which holds ``model`` and ``training``, as the next version.

        ``learned_until`` is the time in UTC up to which it knows the deliveries.
        """
        version = self._last("versions", "version") + 1
        row = [(version, folder, learned_until)]
        self._add("versions", self.spark.createDataFrame(row, "version int, folder string, learned_until string"))
        return version

    def _listed(self, version: int) -> Row:
        return self._rows("versions").filter(F.col("version") == version).first()

    def folder(self, version: int) -> str:
        return self._listed(version)["folder"]

    def learned_until(self, version: int) -> str | None:
        return self._listed(version)["learned_until"]

    def model(self, version: int) -> DelayModel:
        return DelayModel.load(f"{self.folder(version)}/model")

    def training(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder(version)}/training")

    def choose(self, versions: Mapping[str, int]) -> None:
        """Record the version to use from now on for each kind of model."""
        turn = self._last("choices", "choice") + 1
        rows = [(turn, kind, version) for kind, version in versions.items()]
        self._add("choices", self.spark.createDataFrame(rows, "choice int, Model string, version int"))

    def chosen(self) -> dict[str, int]:
        """The version in use for each kind of model; empty for a new store."""
        choices = self._rows("choices")
        if choices is None:
            return {}
        last = choices.groupBy("Model").agg(F.max_by("version", "choice").alias("version"))
        return {row["Model"]: row["version"] for row in last.collect()}
