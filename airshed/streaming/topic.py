"""The reading topic as a stream, and publishing rows to it.

With broker settings the topic is read through Spark's Kafka source.
Without them it is read from a folder of record files (Parquet with the
columns a Kafka source yields), which is how recorded topic data is
replayed; both give the same columns: topic, partition, offset, timestamp,
timestamp_type, key and value.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.schemas import MESSAGE_SCHEMA


def record_files(folder: str, file_name: str | None = None) -> str:
    """The path of recorded topic data: ``folder``, or ``file_name`` in it, which is one file or a folder of files."""
    # A stream takes a single file only from a pattern; the braces make the name one.
    return f"{folder.rstrip('/')}/{{{file_name}}}" if file_name else folder


def read_topic(spark: SparkSession, folder: str | None = None, file_name: str | None = None,
               bootstrap_servers: str | None = None, topic: str | None = None,
               starting_offsets: str = "earliest", starting_time: datetime.datetime | None = None, max_files_per_trigger: int | None = None,
               max_offsets_per_trigger: int | None = None,
               min_partitions: int | None = None) -> DataFrame:
    """A streaming DataFrame of topic records.

    ``bootstrap_servers`` and ``topic`` select Kafka; otherwise records are
    read from ``folder`` (only the file or folder ``file_name`` in it when given).
    ``min_partitions`` spreads each micro-batch over at least that many
    tasks: Kafka splits offset ranges, a file replay is repartitioned.
    """
    if bootstrap_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic).option("startingOffsets", starting_offsets)
                  .option("failOnDataLoss", "true"))
        if starting_time:  # comes before starting offsets; partitions without later records start at their end
            reader = (reader.option("startingTimestamp", str(int(starting_time.timestamp() * 1000)))
                      .option("startingOffsetsByTimestampStrategy", "latest"))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        raw = reader.load()
        return raw.select("topic", "partition", "offset", "timestamp",
                          F.col("timestampType").alias("timestamp_type"), "key", "value")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.parquet(record_files(folder, file_name))
    return records.repartition(min_partitions) if min_partitions else records


def start_offsets(records: DataFrame, start: str | datetime.datetime | dict[int, int]) -> DataFrame:
    """The offset to start from in each partition of the recorded topic: ``topic``, ``partition``, ``first``.

    ``start`` is a broker time (each partition starts at its smallest offset with
    a timestamp at or after it), ``"latest"`` (behind what is there), or offsets by
    partition.  A partition that is not in the result is not read.
    """
    if isinstance(start, dict):
        given = records.sparkSession.createDataFrame(list(start.items()), "partition int, first long")
        return records.select("topic", "partition").distinct().join(given, "partition").select("topic", "partition", "first")
    if start == "latest":
        first = F.max("offset") + 1
    else:
        at = F.lit(start).cast("timestamp")
        first = F.min(F.when(F.col("timestamp") >= at, F.col("offset")))
    return records.groupBy("topic", "partition").agg(first.alias("first")).where("first IS NOT NULL")


def publish(messages: DataFrame, bootstrap_servers: str | None = None, topic: str | None = None,
            folder: str | None = None) -> None:
    """Write ``key``/``value`` messages to the topic (Kafka) or, without
    broker settings, as record files under ``folder``.

    Rows must already be in send order within each Spark partition; the
    Kafka writer sends each partition's rows in order, and Kafka keeps the
    order of one key's messages within its topic partition.
    """
    if bootstrap_servers:
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
    else:
        messages.write.mode("overwrite").parquet(folder)
