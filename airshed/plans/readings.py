"""Runnable reading-topic queries: each takes a session and the folder that
holds ``reading_messages.parquet`` (recorded topic data, a file or a folder
of files) and returns a DataFrame.  The streaming ones replay the recorded
topic through their streaming job, with saved progress under a fresh folder of
the work root, and return the job's result table."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.messages import DECODED_READINGS_SQL, repair_readings
from airshed.functions.messages import decode_readings as decode
from airshed.functions.values import utc_day
from airshed.operators import history
from airshed.operators import readings as R
from airshed.plans.stream import run_stream_reports
from airshed.schemas import READING_NAMES
from airshed.session import fresh_folder
from airshed.sources.store import TableStore
from airshed.sources.tables import read_messages, spread
from airshed.streaming import jobs, windows
from airshed.streaming.health import watched
from airshed.streaming.runner import start_append
from airshed.streaming.topic import start_offsets

MESSAGES = "reading_messages.parquet"


def _source(spark: SparkSession, folder: str) -> jobs.TopicSource:
    """The recorded topic, decoded by at least one task per core."""
    cores = spark.sparkContext.defaultParallelism
    return jobs.TopicSource(folder=folder, file_name=MESSAGES, min_partitions=cores)


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return decode(spread(read_messages(spark, folder)))


# -- batch ------------------------------------------------------------------
def decode_readings(spark, folder):
    return _decoded(spark, folder).drop("timestamp")


def linear_aqi(spark, folder):
    return R.linear_aqi(_decoded(spark, folder)).select(
        "partition", "offset", "pollutant_date", "pollutant_value", "aqi")


def pollutant_first_unit(spark, folder):
    return R.pollutant_first_unit(_decoded(spark, folder))


# -- running aggregates, merged into their table by key -------------------
def _upsert(spark, folder, build, table, keys):
    return jobs.replay(spark, _source(spark, folder), build, "upsert", table, keys)


def stream_peak(spark, folder):
    return _upsert(spark, folder, R.stream_peak, "most_present_pollutant", ["pollutant_date"])


def stream_average(spark, folder):
    table = _upsert(spark, folder, lambda r: R.stream_average(r, keep_parameter=True),
                    "daily_average_of_most_present_pollutant",
                    ["pollutant_date", "pollutant_parameter"])
    return table.select("pollutant_date", "concentration")


def stream_reading_count(spark, folder):
    return _upsert(spark, folder, R.stream_reading_count, "air_quality_index",
                   ["pollutant_date"])


def stream_dominant_pollutant(spark, folder):
    return _upsert(spark, folder, R.stream_dominant_pollutant, "dominant_pollutant",
                   ["pollutant_date"])


def stream_aqi_summary(spark, folder):
    return _upsert(spark, folder, R.stream_aqi_summary, "aqi_summary", ["pollutant_date"])


def stream_sink_upsert(spark, folder):
    return _upsert(spark, folder, R.stream_peak, "peak_by_timestamp", ["pollutant_date"])


def stream_sink_overwrite(spark, folder):
    """The running peak written by replacing the table with each batch's
    updated groups (so the table holds only the last batch's groups)."""
    return jobs.replay(spark, _source(spark, folder), R.stream_peak, "overwrite",
                       "most_present_pollutant")


def stream_location_latest(spark, folder):
    return _upsert(spark, folder, R.stream_location_latest, "location_latest",
                   ["pollutant_location_id", "pollutant_parameter"])


def stream_location_stats(spark, folder):
    return _upsert(spark, folder, R.stream_location_stats, "location_stats",
                   ["pollutant_location_id", "pollutant_parameter"])


def stream_late_readings(spark, folder):
    return _upsert(spark, folder, R.stream_late_readings, "late_readings", ["broker_day"])


def stream_corrupt_rate(spark, folder):
    return _upsert(spark, folder, R.stream_corrupt_rate, "corrupt_rate", ["hour_start"])


def stream_first_seen(spark, folder):
    return _upsert(spark, folder, R.stream_first_seen, "first_seen", ["pollutant_location_id"])


def approx_distinct_locations_per_day(spark, folder):
    return _upsert(spark, folder, R.approx_distinct_locations_per_day,
                   "locations_per_day", ["day"])


def _from_parts(spark, folder, part, whole, table, **more):
    return jobs.replay_parts(spark, _source(spark, folder), part, whole, table, **more)


def readings_daily_rollup(spark, folder):
    return _from_parts(spark, folder, R.rollup_parts, R.readings_daily_rollup, "readings_daily")


def stream_daily_average(spark, folder):
    """Mean value per day and pollutant; each day is written once its records may no longer be late."""
    return windows.replay_windows(spark, _source(spark, folder), windows.DAILY_AVERAGE, "daily_average")


def stream_hourly_window(spark, folder):
    return windows.replay_windows(spark, _source(spark, folder), windows.HOURLY, "hourly_window")


def stream_sliding_24h(spark, folder):
    return windows.replay_windows(spark, _source(spark, folder), windows.SLIDING_24H, "sliding_24h")


def stream_sensor_sessions(spark, folder):
    return windows.replay_windows(spark, _source(spark, folder), windows.SESSIONS, "sensor_sessions")


def stream_exceedance_alerts(spark, folder):
    return jobs.replay(spark, _source(spark, folder), R.stream_exceedance_alerts, "append",
                       "exceedance_alerts")


def stream_dedupe(spark, folder):
    return _from_parts(spark, folder, jobs.delivered, jobs.batch_dedupe, "deduplicated", decode=False)


# -- jobs with more than one output ----------------------------------------
LANDED_COLUMNS = ["partition", "offset", "timestamp", *READING_NAMES]

#: The writer of repaired readings.
REPAIR = "repair"


def _landed_tables(rows: DataFrame, keep: list[str]) -> dict[str, DataFrame]:
    """Decoded records as rows of the readings and of the quarantine."""
    return {"readings": rows.where(~F.col("corrupt")).select(*keep, *LANDED_COLUMNS),
            "quarantine": rows.where(F.col("corrupt")).select(*keep, "partition", "offset", "timestamp", "line")}


def _landing(rows: DataFrame, store: TableStore, root: str, trigger: str | None, keep: list[str]):
    """Land decoded records; each micro-batch is added to both tables at once, under its batch id."""
    return start_append(rows, store, "readings", f"{root}/checkpoint", trigger=trigger,
                        split=lambda batch: _landed_tables(batch, keep),
                        state_partitions=rows.sparkSession.sparkContext.defaultParallelism)


def land_readings(spark: SparkSession, source: jobs.TopicSource, root: str,
                  trigger: str | None = "availableNow"):
    """Land the topic as a typed readings table; corrupt records go to a
    quarantine with their raw text.  Each micro-batch is appended to both
    tables under its batch id, so a restart lands every record once."""
    store = TableStore(spark, f"{root}/store")
    return store, _landing(decode(source.read(spark)), store, root, trigger, [])


def replay_from(spark: SparkSession, source: jobs.TopicSource, root: str,
                start: str | datetime.datetime | dict[int, int], trigger: str | None = "availableNow"):
    """Land the recorded topic again from a broker time, from given offsets or from ``"latest"``.

    Where each partition starts is worked out once and kept under ``root``, so a
    restart goes on from the saved progress.  ``source`` limits the size of a
    micro-batch.  A Kafka topic finds its start by itself: set ``starting_time``
    on its source and use :func:`land_readings`.
    """
    store = TableStore(spark, f"{root}/store")
    if not store.exists("starts"):
        store.replace("starts", start_offsets(source.recorded(spark), start))
    records, starts = source.read(spark), store.read("starts")  # one row per partition
    wanted = records.join(starts, ["topic", "partition"]).where(F.col("offset") >= F.col("first"))
    rows = decode(wanted, keep=["topic", "partition", "offset", "timestamp"])
    return store, _landing(rows, store, root, trigger, ["topic"])


def topic_replay_from(spark, folder, start: str = "2023-03-01 00:00:00"):
    """What was landed and set aside in each partition, reading from ``start`` (UTC)."""
    at = datetime.datetime.fromisoformat(start).replace(tzinfo=datetime.timezone.utc)
    store, query = replay_from(spark, _source(spark, folder), fresh_folder(spark, "replay"), at)
    query.awaitTermination()
    if not store.exists("readings"):
        return spark.createDataFrame([], "topic string, partition int, first_offset long, last_offset long, "
                                         "landed long, quarantined long")
    place = ["topic", "partition", "offset"]
    both = store.read("readings").select(*place, F.lit(1).alias("good")).unionByName(
        store.read("quarantine").select(*place, F.lit(0).alias("good")))
    return both.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.sum("good").alias("landed"), F.sum(1 - F.col("good")).alias("quarantined"))


TOPIC_REPLAY_FROM_SQL = f"""
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) FILTER (WHERE NOT corrupt) AS landed, count(*) FILTER (WHERE corrupt) AS quarantined
FROM {DECODED_READINGS_SQL} JOIN reading_messages USING ("partition", "offset")
JOIN (SELECT topic, "partition", min("offset") AS first FROM reading_messages
      WHERE "timestamp" >= TIMESTAMPTZ '2023-03-01 00:00:00+00' GROUP BY ALL) USING (topic, "partition")
WHERE "offset" >= first GROUP BY ALL
"""


def repair_quarantine(store: TableStore) -> None:
    """Move readings that can be repaired from the quarantine to the landed readings.

    Both tables change at once, so each repaired reading is added once, however
    often this runs; lost records stay in the quarantine.
    """
    if not store.exists("quarantine"):
        return
    place = ["partition", "offset", "timestamp"]
    repaired = repair_readings(store.read("quarantine"), [*place, "line"]).persist()
    try:
        good = repaired.where("repaired").select(*LANDED_COLUMNS)
        store.append_all({"readings": good}, writer=REPAIR,
                         replace={"quarantine": repaired.where("NOT repaired").select(*place, "line")})
    finally:
        repaired.unpersist()


def _landed(spark: SparkSession, folder: str, purpose: str) -> TableStore:
    """A new store with the whole recorded topic landed; both tables are there even if the topic is empty."""
    source = _source(spark, folder)
    store, query = land_readings(spark, source, fresh_folder(spark, purpose))
    query.awaitTermination()
    if not store.exists("readings"):
        store.replace_all(_landed_tables(decode(source.recorded(spark).limit(0)), []))
    return store


def readings_repair(spark, folder):
    """The corrupt records of the landed topic, with the fields of those that could be repaired."""
    store = _landed(spark, folder, "repair")
    repair_quarantine(store)
    place = ["partition", "offset"]
    back = store.appended("readings", REPAIR).select(*place, F.lit(True).alias("repaired"), *READING_NAMES)
    lost = store.read("quarantine").select(*place, F.lit(False).alias("repaired"))
    return back.unionByName(lost, allowMissingColumns=True)


def stream_watermark_health(spark, folder):
    """The micro-batches of an hourly count that drops readings more than a day late."""
    source, root = _source(spark, folder), fresh_folder(spark, "health")
    store = TableStore(spark, f"{root}/store")
    counts = (decode(source.read(spark)).withWatermark("pollutant_date", "1 day")
              .groupBy(F.window("pollutant_date", "1 hour"), "pollutant_parameter").count())
    return watched(spark, lambda: start_append(counts, store, "hourly_counts", f"{root}/checkpoint", name="hourly_counts",
                                               state_partitions=spark.sparkContext.defaultParallelism), store)


def update_history(store: TableStore, records: DataFrame) -> DataFrame:
    """Take the topic's new records into the tiered reading history in ``store`` and return the history.

    New are records behind the last offset taken from their partition.  The
    history and these offsets change together, so every record counts once,
    whatever fails in between; without new records nothing changes.
    """
    place = ["topic", "partition"]
    if store.exists("history_offsets"):
        seen = store.read("history_offsets")  # one row per partition
        new = records.join(F.broadcast(seen.select(*place, "last")), place, "left").where(
            "last IS NULL OR offset > last").drop("last")
    else:
        seen, new = None, records
    if not new.isEmpty() or seen is None:
        ends = new.groupBy(*place).agg(F.max("offset").alias("last"), F.max("timestamp").alias("latest"))
        if seen is not None:
            ends = seen.unionByName(ends).groupBy(*place).agg(F.max("last").alias("last"), F.max("latest").alias("latest"))
        offsets = store.stage("history_offsets", ends)
        today = store.staged(offsets).agg(F.unix_date(utc_day(F.max("latest")))).first()[0] or 0
        rows = history.single_readings(decode(new))
        if store.exists("history"):
            rows = rows.unionByName(store.read("history").drop("tier"))
        store.replace_all({"history": history.in_tiers(rows, today)}, staged={"history_offsets": offsets})
    return history.with_means(store.read("history"))


def reading_history_tiers(spark, folder):
    """The topic's readings as a history that keeps only recent ones singly."""
    return update_history(TableStore(spark, fresh_folder(spark, "history")), spread(read_messages(spark, folder)))


def readings_landing(spark, folder):
    return _landed(spark, folder, "landing").read("readings")


def stream_reports(spark, folder):
    return run_stream_reports(spark, _source(spark, folder), fresh_folder(spark, "stream-reports"))
