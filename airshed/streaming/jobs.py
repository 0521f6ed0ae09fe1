"""Streaming jobs over the reading topic.

Each job decodes the topic, runs one stateful query with its own saved
progress (checkpoint), and keeps a result table current in a
:class:`~airshed.sources.store.TableStore`: update-mode aggregates are
merged by key, append-mode outputs (finished windows, landed records,
alerts) are appended once per micro-batch.

:func:`replay` runs a job over recorded topic data until it is drained.
:func:`replay_parts` does so for windows and duplicates, where records may
come in any order: each micro-batch leaves its parts (partial aggregates), and
the result table is made from all parts once the input is drained.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.messages import decode_readings
from airshed.schemas import MESSAGE_SCHEMA
from airshed.session import fresh_folder
from airshed.sources.store import TableStore
from airshed.streaming.runner import start_append, start_overwrite, start_upsert
from airshed.streaming.topic import read_topic, record_files


@dataclass
class TopicSource:
    """Where a job reads the topic: Kafka settings, or a folder of record
    files (optionally only what is called ``file_name`` in it, a file or a
    folder of files).

    ``starting_offsets`` and ``starting_time`` say where a query begins that has
    no saved progress (Kafka only; recorded topics begin with their first file,
    see :func:`airshed.plans.readings.replay_from`).
    """
    folder: str | None = None
    file_name: str | None = None
    bootstrap_servers: str | None = None
    topic: str | None = None
    max_files_per_trigger: int | None = None
    min_partitions: int | None = None
    starting_offsets: str = "earliest"
    max_offsets_per_trigger: int | None = None
    starting_time: datetime.datetime | None = None

    def recorded(self, spark: SparkSession) -> DataFrame:
        """The records that lie in the folder now."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(record_files(self.folder, self.file_name))

    def read(self, spark: SparkSession) -> DataFrame:
        return read_topic(spark, self.folder, self.file_name, self.bootstrap_servers,
                          self.topic, starting_offsets=self.starting_offsets,
                          starting_time=self.starting_time,
                          max_offsets_per_trigger=self.max_offsets_per_trigger,
                          max_files_per_trigger=self.max_files_per_trigger,
                          min_partitions=self.min_partitions)


def replay(spark: SparkSession, source: TopicSource,
           build: Callable[[DataFrame], DataFrame], kind: str, table: str,
           keys: list[str] | None = None, root: str | None = None,
           decode: bool = True, state_partitions: int | None = None) -> DataFrame:
    """Run one streaming job over ``source`` until the input is drained and
    return its result table as read back.

    ``kind`` is ``"upsert"`` (update mode, merged by ``keys``),
    ``"overwrite"`` (update mode, table replaced by each batch) or
    ``"append"`` (append mode).  Running it again with the same ``root`` resumes from the saved progress.
    ``state_partitions`` defaults to one per core of the cluster.
    """
    parts = state_partitions or spark.sparkContext.defaultParallelism
    root = root or fresh_folder(spark, f"stream-{table}")
    store = TableStore(spark, f"{root}/store")
    checkpoint = f"{root}/checkpoint"
    records = source.read(spark)
    rows = decode_readings(records) if decode else records
    result = build(rows)

    def start():
        if kind == "upsert":
            return start_upsert(result, store, table, keys, checkpoint, state_partitions=parts)
        if kind == "overwrite":
            return start_overwrite(result, store, table, checkpoint, state_partitions=parts)
        return start_append(result, store, table, checkpoint, state_partitions=parts)

    start().awaitTermination()
    if not store.exists(table):
        return spark.createDataFrame([], result.schema)
    return store.read(table)


def replay_parts(spark: SparkSession, source: TopicSource, part: Callable[[DataFrame], DataFrame],
                 whole: Callable[[DataFrame], DataFrame], table: str, root: str | None = None,
                 decode: bool = True) -> DataFrame:
    """Run one job over ``source`` until it is drained and return its result table.

    ``part`` turns a micro-batch into rows that are kept once per batch;
    ``whole`` makes the result from the parts of all batches.  The stream itself
    keeps no state, and nothing is dropped as late.  Running it again with the
    same ``root`` reads only new records and corrects the result by them.
    """
    root = root or fresh_folder(spark, f"stream-{table}")
    store, parts = TableStore(spark, f"{root}/store"), f"{table}_parts"
    records = source.read(spark)
    rows = decode_readings(records) if decode else records
    start_append(rows, store, parts, f"{root}/checkpoint",
                 split=lambda batch: {parts: part(batch)}).awaitTermination()
    if not store.exists(parts):
        empty = spark.createDataFrame([], rows.schema)
        return whole(part(empty))
    store.replace(table, whole(store.read(parts)))
    return store.read(table)


# -- repeated deliveries ------------------------------------------------------
def delivered(records: DataFrame) -> DataFrame:
    """What duplicate removal needs to know of each record."""
    return records.select("key", "value", "partition", "offset", "timestamp")


def batch_dedupe(records: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Drop a record when an earlier record with the same key and value bytes
    has a broker timestamp at most ``window_seconds`` before it, in whatever
    order the records were read."""
    from pyspark.sql import Window
    w = (Window.partitionBy(F.coalesce(F.hex("key"), F.lit("-")), "value")
         .orderBy("timestamp", "partition", "offset"))
    prev = F.lag("timestamp").over(w)
    gap = F.unix_micros("timestamp") - F.unix_micros(prev)
    kept = records.withColumn("_gap", gap).where(
        F.col("_gap").isNull() | (F.col("_gap") > window_seconds * 1_000_000))
    return kept.select("partition", "offset", "timestamp", F.col("value").cast("string")
                       .alias("value"))
