"""Windowed results that run until stopped, with bounded state and late corrections.

A stream's own windows drop what comes after the watermark.  Here nothing is
dropped: each micro-batch adds its share to the windows that are still open,
and a window is written to the result table once event time has passed its end
by the allowed lateness.  The result table keeps the sums that its values come
from, so a record that arrives later, also after a restart, is added to the row
that is already there.

Open windows lie in a table of their own, which holds no more than the windows
of the lateness limit.  Open windows, results and the clock change together
under the id of the micro-batch, so a replayed batch counts once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.messages import decode_readings
from airshed.operators import readings as R
from airshed.schemas import MESSAGE_SCHEMA
from airshed.session import fresh_folder
from airshed.sources.store import TableStore
from airshed.streaming.runner import start_batches

#: How long after a window's end records may come before it is written.
LATENESS = "7 days"


@dataclass(frozen=True)
class Windows:
    """What a windowed result is made of.

    ``parts`` turns readings into shares of windows, and ``combine`` makes one
    row per window from shares and earlier rows, whatever their number.
    ``ends`` is the column expression of a window's end.  Rows with the same
    ``keys`` are replaced together.  ``values`` are the columns worked out from
    the sums, and ``starts``, if windows have a fixed grid, their start.
    """

    parts: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]
    ends: str
    keys: list[str]
    columns: list[str]
    values: dict[str, str] = field(default_factory=dict)
    starts: str | None = None


def summed(keys: list[str], sums: list[str]) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in sums))


def joined_sessions(rows: DataFrame) -> DataFrame:
    """One row for sessions of a location that overlap; each lasts until a silence of the gap has passed."""
    order = Window.partitionBy("pollutant_location_id").orderBy("session_start")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(before > F.col("session_start"), 0).otherwise(1)
    numbered = rows.withColumn("_new", new).withColumn("_session", F.sum("_new").over(order))
    return numbered.groupBy("pollutant_location_id", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("readings").alias("readings")).drop("_session")


def _mean(name: str) -> dict[str, str]:
    return {name: "CASE WHEN valid_values > 0 THEN total / valid_values END"}


def _sliding(readings: DataFrame) -> DataFrame:
    return R.sliding_sums(R.hourly_parts(readings))


_DAY = ["day_start", "pollutant_parameter"]
_HOUR = ["window_start", "pollutant_city", "pollutant_parameter"]
_ROLLING = ["window_start", "pollutant_location_id", "pollutant_parameter"]
_SUMS = ["readings", "total", "valid_values"]

#: Mean value per UTC day and pollutant.
DAILY_AVERAGE = Windows(R.daily_parts, summed(_DAY, _SUMS[1:]), "day_start + INTERVAL 1 DAY", _DAY,
                        [*_DAY, "concentration"], _mean("concentration"), "day_start")

#: Readings and mean value per UTC hour, city and pollutant.
HOURLY = Windows(R.hourly_parts, summed(_HOUR, _SUMS), "window_start + INTERVAL 1 HOUR", _HOUR,
                 [*_HOUR, "readings", "mean_value"], _mean("mean_value"), "window_start")

#: Readings and mean value of the 24 hours from each whole hour, per location and pollutant.
SLIDING_24H = Windows(_sliding, summed(_ROLLING, _SUMS), "window_start + INTERVAL 24 HOURS", _ROLLING,
                      ["window_start", "window_end", *_ROLLING[1:], "readings", "mean_value"],
                      {"window_end": "window_start + INTERVAL 24 HOURS"} | _mean("mean_value"), "window_start")

#: Activity of each location between silences of two hours.  A location's sessions are replaced together.
SESSIONS = Windows(lambda readings: R.stream_sensor_sessions(R.session_parts(readings)), joined_sessions,
                   "session_end", ["pollutant_location_id"],
                   ["pollutant_location_id", "session_start", "session_end", "readings"])


class WindowTable:
    """The result table of one windowed job, with its open windows beside it."""

    def __init__(self, store: TableStore, windows: Windows, table: str, lateness: str = LATENESS):
        self.store, self.windows, self.table = store, windows, table
        self.open, self.clock, self.lateness = f"{table}_open", f"{table}_clock", lateness

    def add(self, readings: DataFrame, batch_id: int, writer: str) -> None:
        """Take in a micro-batch and write the windows that it ends."""
        if self.store.is_done(self.open, batch_id, writer):
            return
        shares, now = self.windows.combine(self.windows.parts(readings)), readings.agg(F.max("pollutant_date").alias("now"))
        if self.store.exists(self.open):
            shares = shares.unionByName(self.store.read(self.open))
            now = now.union(self.store.read(self.clock)).agg(F.max("now").alias("now"))
        held, now = self.windows.combine(shares).persist(), now.persist()
        try:
            limit = F.lit(now.first().now) - F.expr(f"INTERVAL {self.lateness}")
            over = F.coalesce(F.expr(self.windows.ends) <= limit, F.lit(False))
            self._write(held.where(over), held.where(~over), now, batch_id, writer)
        finally:
            held.unpersist()
            now.unpersist()

    def close(self) -> None:
        """Write the windows that are still open, once the input is used up."""
        if self.store.exists(self.open):
            held = self.store.read(self.open)
            self._write(held, held.limit(0), self.store.read(self.clock), None, "")

    def _write(self, over: DataFrame, still: DataFrame, now: DataFrame, batch_id: int | None, writer: str) -> None:
        tables = {self.open: still, self.clock: now}
        if not over.isEmpty():
            if self.store.exists(self.table):
                over = self.windows.combine(over.unionByName(self._earlier(over).select(over.columns)))
            tables[self.table] = over.withColumns({name: F.expr(value) for name, value in self.windows.values.items()})
        self.store.apply(tables, {self.table: self.windows.keys}, batch_id, writer)

    def _earlier(self, over: DataFrame) -> DataFrame:
        """The written rows that ended windows add to."""
        rows = self.store.read(self.table)
        if self.windows.starts:  # a scan skips files and row groups outside this span
            span = over.agg(F.min(self.windows.starts), F.max(self.windows.starts)).first()
            rows = rows.where(F.col(self.windows.starts).between(*span))
        keys = over.select([F.col(key).alias(f"_{key}") for key in self.windows.keys]).distinct()
        return rows.join(keys, [rows[key].eqNullSafe(keys[f"_{key}"]) for key in self.windows.keys], "left_semi")

    def read(self) -> DataFrame:
        if self.store.exists(self.table):
            return self.store.read(self.table).select(self.windows.columns)
        nothing = decode_readings(self.store.spark.createDataFrame([], MESSAGE_SCHEMA))
        return self.windows.combine(self.windows.parts(nothing)).withColumns(
            {name: F.expr(value) for name, value in self.windows.values.items()}).select(self.windows.columns)


def start_windows(spark: SparkSession, source, windows: Windows, table: str, root: str,
                  lateness: str = LATENESS, trigger: str | None = "1 minute"):
    """Start a windowed job that runs until stopped; returns its table and the running query.

    ``source`` is a :class:`~airshed.streaming.jobs.TopicSource`.  Starting it
    again with the same ``root`` resumes from the saved progress.
    """
    result = WindowTable(TableStore(spark, f"{root}/store"), windows, table, lateness)
    checkpoint = f"{root}/checkpoint"
    query = start_batches(decode_readings(source.read(spark)),
                          lambda readings, batch_id: result.add(readings, batch_id, checkpoint), checkpoint, trigger)
    return result, query


def replay_windows(spark: SparkSession, source, windows: Windows, table: str, root: str | None = None,
                   lateness: str = LATENESS) -> DataFrame:
    """Run a windowed job until the input is used up, write what is still open, and return the result."""
    result, query = start_windows(spark, source, windows, table, root or fresh_folder(spark, f"stream-{table}"),
                                  lateness, trigger=None)
    query.awaitTermination()
    result.close()
    return result.read()
