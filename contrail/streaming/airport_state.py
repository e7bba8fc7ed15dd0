"""Current departure delays of every airport, kept up to date as reports arrive.

A flight is current at its origin from its report until an hour after it left.
Each airport's state holds only its current flights. A timer, set to the moment when
the next of them drops out, wakes an airport that gets no more reports. Time is that
of the reports, so the result doesn't depend on how they are cut into batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

CURRENT_MICROS = 60 * 60_000_000
CHANGES = "Origin string, since long, flights long, delay long"
STATE = "flights array<long>, ends array<long>, delays array<long>"


def changes_until(
    now: int, current: tuple[np.ndarray, np.ndarray], added: tuple[np.ndarray, np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``since, flights, delay`` after each moment up to ``now`` at which something changed.

    ``current`` holds end and delay of flights that are current already, ``added``
    start, end and delay of new ones. ``delay`` is the sum over all current flights.
    """
    (ends, delays), (starts, new_ends, new_delays) = current, added
    time = np.concatenate([starts, ends, new_ends])
    number = np.concatenate([np.ones(len(starts), np.int64), np.full(len(ends) + len(new_ends), -1)])
    delay = np.concatenate([new_delays, -delays, -new_delays])
    order = np.argsort(time, kind="stable")
    order = order[time[order] <= now]
    time = time[order]
    last = np.append(time[1:] != time[:-1], True)[: len(time)]
    return time[last], (len(ends) + np.cumsum(number[order]))[last], (delays.sum() + np.cumsum(delay[order]))[last]


def _update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    ids, ends, delays = (np.array(values, np.int64) for values in (state.get if state.exists else ([], [], [])))
    clock = state.getCurrentWatermarkMs()
    new = pd.concat([pd.DataFrame(columns=["flight_id", "reported", "ends", "delay"], dtype=np.int64), *(() if state.hasTimedOut else frames)])
    new = new[~new["flight_id"].isin(ids)].drop_duplicates("flight_id")
    now = max(clock * 1000, new["reported"].max() if len(new) else 0)
    added = [new[name].to_numpy(np.int64) for name in ("reported", "ends", "delay")]
    since, flights, delay = changes_until(now, (ends, delays), tuple(added))

    ids, ends, delays = (np.concatenate(pair) for pair in ((ids, new["flight_id"].to_numpy(np.int64)), (ends, added[1]), (delays, added[2])))
    left = ends > now
    if left.any():
        state.update(tuple(values[left].tolist() for values in (ids, ends, delays)))
        # A timer goes off once the clock has passed it.
        state.setTimeoutTimestamp(max(int(ends[left].min()) // 1000 - 1, clock + 1))
    elif state.exists:
        state.remove()
    yield pd.DataFrame({"Origin": key[0], "since": since, "flights": flights, "delay": delay})


def airport_changes(departures_stream: DataFrame) -> DataFrame:
    """``Origin, since, flights, delay``: one row for each moment at which an airport changed.

    Reports come in the order of ``reported_at``. Copies of a report count once,
    and reports that come when their flight is no longer current never do.
    """
    ends = F.unix_micros("departed_at") + CURRENT_MICROS
    reports = departures_stream.filter("Origin is not null and DepDelay is not null").withWatermark("reported_at", "0 seconds").select(
        "Origin", "reported_at", "flight_id", F.unix_micros("reported_at").alias("reported"), ends.alias("ends"),
        F.col("DepDelay").cast("long").alias("delay"),
    )
    return reports.filter("reported < ends").groupBy("Origin").applyInPandasWithState(
        _update, CHANGES, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def _write(changes: DataFrame, batch: int, path: str) -> None:
    changes.withColumn("batch", F.lit(batch).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch").parquet(path)


def start_airport_state(
    departures_stream: DataFrame, changes_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Record every change of every airport at ``changes_path``; a repeated batch replaces its own rows."""
    writer = airport_changes(departures_stream).writeStream.foreachBatch(
        lambda changes, batch: _write(changes, batch, changes_path)
    ).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def airport_history(spark: SparkSession, changes_path: str) -> DataFrame:
    """``Origin, since, flights, mean_delay`` from the recorded changes.

    Where two batches hold reports of the same moment, the later one knows both.
    """
    changes = spark.read.parquet(changes_path)
    last = changes.groupBy("Origin", "since").agg(F.max_by(F.struct("flights", "delay"), "batch").alias("last"))
    flights = F.col("last.flights")
    return last.select(
        "Origin", F.timestamp_micros("since").alias("since"), flights.alias("flights"),
        F.when(flights > 0, F.col("last.delay") / flights).alias("mean_delay"),
    )
