"""Session-level helpers: table access, the shared scratch folder, size checks."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup (rows) that is broadcast to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 500_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named Parquet table under ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the SparkContext or the ``spark.checkpoint.dir`` setting. When
    neither is set, a local run gets a fresh local folder; on a cluster, whose
    machines share no local folder, that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        require_local(sc.master)
        configured = tempfile.mkdtemp(prefix="contrail-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def require_local(master: str) -> None:
    """Raise unless driver and executors are one process on one machine."""
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Unlike a cache, the result survives the loss of executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its known row count is within ``limit``.

    ``rows`` must come from a count of the materialised frame; larger
    lookups are left to a shuffle join.
    """
    return F.broadcast(df) if rows <= limit else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def empty_files(spark: SparkSession, path: str) -> list[str]:
    """URL-encoded paths of data files without any byte; Spark's readers skip them.

    Folders are listed one by one, and only empty files are kept. Hadoop's own
    recursive listing also asks for each file's owner and blocks, which on a local
    disk starts a process per file.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders, found = [hpath], []
    while folders:
        listing = fs.listStatusIterator(folders.pop())
        while listing.hasNext():
            status = listing.next()
            if status.isDirectory():
                folders.append(status.getPath())
            elif status.getLen() == 0 and not status.getPath().getName().startswith(("_", ".")):
                found.append(status.getPath().toUri().toString())
    return found
