"""The streaming job: three running reading aggregates from one topic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.messages import decode_readings
from airshed.operators import readings
from airshed.operators.exports import publish_messages
from airshed.schemas import EXPORT_COLUMNS
from airshed.sources.store import TableStore
from airshed.sources.tables import read_csv_text
from airshed.streaming.jobs import TopicSource
from airshed.streaming.runner import start_upsert
from airshed.streaming.topic import publish

# Result table, aggregate and upsert key of each running report.
STREAM_REPORTS = {
    "stream_peak": ("most_present_pollutant", readings.stream_peak, ["pollutant_date"]),
    "stream_average": ("daily_average_of_most_present_pollutant",
                       lambda r: readings.stream_average(r, keep_parameter=True),
                       ["pollutant_date", "pollutant_parameter"]),
    "stream_reading_count": ("air_quality_index", readings.stream_reading_count,
                             ["pollutant_date"]),
}


def start_stream_reports(spark: SparkSession, source, store: TableStore, root: str,
                         trigger: str | None = "1 minute",
                         state_partitions: int | None = None) -> list:
    """Start the three queries, each with its own checkpoint under ``root``.

    Each query keeps every group's latest value in its table; stopping and
    restarting with the same ``root`` resumes from the saved progress, with
    no record lost or counted twice.
    """
    started = []
    for key, (table, build, keys) in STREAM_REPORTS.items():
        rows = decode_readings(source.read(spark))
        started.append(start_upsert(build(rows), store, table, keys,
                                    f"{root}/checkpoints/{key}", trigger=trigger, name=key,
                                    state_partitions=state_partitions))
    return started


def run_stream_reports(spark: SparkSession, source, root: str,
                       trigger: str | None = "availableNow") -> DataFrame:
    """Run the three reports until stopped (or, with ``availableNow``, until
    the topic is drained) and return each table's row count."""
    store = TableStore(spark, f"{root}/store")
    parts = spark.sparkContext.defaultParallelism
    for query in start_stream_reports(spark, source, store, root, trigger, parts):
        query.awaitTermination()
    # A topic without records leaves no table behind.
    counts = [(store.read(table) if store.exists(table) else spark.range(0)).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(key).alias("table_name"), "row_count")
              for key, (table, _, _) in STREAM_REPORTS.items()]
    return reduce(DataFrame.unionByName, counts)


def publish_export(spark: SparkSession, export_csv: str, bootstrap_servers: str | None = None,
                   topic: str = "aq_readings", folder: str | None = None) -> None:
    """Send each row of an export CSV file to the topic; columns are matched by the header, null is empty text."""
    export = read_csv_text(spark, export_csv, line_breaks=True).select(EXPORT_COLUMNS).fillna("")
    publish(publish_messages(export, topic), bootstrap_servers, topic, folder)


def run_export_reports(spark: SparkSession, export_csv: str, root: str, bootstrap_servers: str | None = None,
                       topic: str = "aq_readings", trigger: str | None = "availableNow") -> TableStore:
    """Publish an export CSV file to the reading topic and keep the running reports current from it.

    The file's columns are matched by its header.  Publishing is noted once it is
    complete, and reading begins after that: started again with the same
    ``root``, the job publishes nothing twice and resumes the reports.  Without a
    broker the topic is a folder under ``root``.
    """
    store = TableStore(spark, f"{root}/store")
    if not store.exists("published"):
        publish_export(spark, export_csv, bootstrap_servers, topic, f"{root}/topic")
        store.replace("published", spark.createDataFrame([(export_csv,)], "file string"))
    source = (TopicSource(bootstrap_servers=bootstrap_servers, topic=topic) if bootstrap_servers
              else TopicSource(folder=f"{root}/topic"))
    parts = spark.sparkContext.defaultParallelism
    for query in start_stream_reports(spark, source, store, root, trigger, parts):
        query.awaitTermination()
    return store


def peaks_and_counts(store: TableStore) -> DataFrame:
    """The peak and the number of readings at each reading time, from two of the running reports."""
    peaks, counts = store.read("most_present_pollutant"), store.read("air_quality_index")
    return (counts.join(peaks.withColumnRenamed("pollutant_date", "at"), F.col("pollutant_date").eqNullSafe(F.col("at")))
            .select("pollutant_date", "concentration", "aqi_count"))
