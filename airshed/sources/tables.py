"""Reading input tables and writing CSV zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.schemas import DAILY_SCHEMA, MESSAGE_SCHEMA

# CSV options that round-trip text exactly: RFC 4180 quoting, no trimming,
# null written as an unquoted empty field and the empty string as "".
CSV_EXACT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Reading tells an empty field (null) from an empty text in quotes; the mark for null must not be a text itself.
CSV_READ = CSV_EXACT | {"nullValue": "\u0000null\u0000"}

#: Rows of a CSV file in a zone, at most; a file is read by one task.
ZONE_FILE_ROWS = 250_000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the input tables, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_csv_text(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """A headed CSV file or folder with every column read as text, named by the header.

    Large files are split between tasks.  Set ``line_breaks`` if quoted fields
    may hold line breaks; each file is then read by one task.
    """
    return spark.read.options(**CSV_READ, multiLine=str(line_breaks).lower()).csv(path)


def read_landing(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """The daily summary landing file: CSV with a header, or Parquet of text.

    The header may name the columns in any order; a missing one is an error.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_csv_text(spark, path, line_breaks).select(DAILY_SCHEMA.names)


def write_csv_zone(df: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with a headed CSV copy of ``df``."""
    df.write.mode("overwrite").option("maxRecordsPerFile", ZONE_FILE_ROWS).options(**CSV_EXACT).csv(path)


def read_messages(spark: SparkSession, folder: str, name: str = "reading_messages") -> DataFrame:
    """The reading topic's records as a batch frame."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Give a batch frame at least one partition per core before CPU-heavy
    row work (decoding lines).

    A small input stored as one Parquet row group is read by a single task;
    a round-robin repartition then spreads the decoding over all cores.  An
    input that already has enough partitions (any large one) is returned
    unchanged, so no shuffle is added at scale.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def write_checked(rows: DataFrame, folder: str) -> DataFrame:
    """Write checked rows in one pass as two tables: ``<folder>/valid=true`` has those whose
    column ``valid`` is true, ``<folder>/valid=false`` is the quarantine.

    Returns the rows of both as read back, with the columns in their given order.
    """
    rows.write.partitionBy("valid").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)
