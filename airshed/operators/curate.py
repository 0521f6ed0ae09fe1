"""Curating the daily rows: raw zone, processed zone, typing and quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.values import DECIMAL_PATTERN, PADDED_DECIMAL, finite, strip_blanks, valid_day
from airshed.operators.sqltext import day_sql
from airshed.schemas import CURATION_DROPPED, DAILY_COLUMNS
from airshed.sources.store import TableStore
from airshed.sources.tables import read_csv_text, read_landing, spread, write_checked, write_csv_zone


#: Where the tables of raw deliveries begin in a store.
DELIVERIES = "raw_daily/"


def raw_ingest(spark: SparkSession, landing_path: str, raw_zone: str, line_breaks: bool = True) -> DataFrame:
    """Copy the landing file into the raw zone unchanged, as headed CSV.

    Every column stays text and every value is kept exactly (nulls, blanks,
    case, commas, quotes, line breaks); the folder is replaced.  Returns the raw
    zone as read back.  A landing CSV that is known to hold no line breaks inside
    fields may be read by many tasks at once: pass ``line_breaks=False``.
    """
    # A small landing file is one task; spreading it writes one CSV file per
    # core so every later pass over the raw zone runs in parallel.
    write_csv_zone(spread(read_landing(spark, landing_path, line_breaks)), raw_zone)
    return read_raw_zone(spark, raw_zone)


def read_raw_zone(spark: SparkSession, raw_zone: str) -> DataFrame:
    """The raw zone; its files are of bounded size, so each is read whole by one task."""
    return read_csv_text(spark, raw_zone, line_breaks=True)


def land_delivery(spark: SparkSession, path: str, delivery: str, store: TableStore, line_breaks: bool = True) -> None:
    """Land a CSV delivery of daily rows in the raw table, in place of the same delivery's earlier rows.

    Columns are matched by the names in the file's header, in any order; a
    column that the file lacks is null.  All values stay text.  Each delivery is
    a table of its own in ``store``, so others stay as they are.
    """
    given = read_csv_text(spark, path, line_breaks)
    named = {name.lower(): name for name in given.columns}
    columns = [F.col(f"`{named[name]}`") if name in named else F.lit(None).cast("string") for name in DAILY_COLUMNS]
    store.replace(f"{DELIVERIES}{delivery}", given.select(*(c.alias(n) for c, n in zip(columns, DAILY_COLUMNS))))


def read_deliveries(store: TableStore) -> DataFrame:
    """The raw table: the rows of all deliveries, with the name of each row's delivery."""
    parts = [store.read(name).withColumn("delivery", F.lit(name.removeprefix(DELIVERIES)))
             for name in store.names() if name.startswith(DELIVERIES)]
    return reduce(DataFrame.unionByName, parts)


def curate_columns(raw: DataFrame) -> DataFrame:
    """Drop the nine unused columns by name; absent ones are ignored and the
    rest keep their order.  No row is filtered, typed or deduplicated."""
    return raw.drop(*CURATION_DROPPED)


def curate_daily(spark: SparkSession, raw_zone: str, processed_zone: str) -> DataFrame:
    """Build the processed zone (Parquet of text) from the raw zone and
    return it as read back."""
    curate_columns(read_raw_zone(spark, raw_zone)).write.mode("overwrite").parquet(processed_zone)
    return spark.read.parquet(processed_zone)


def _finite_decimal(c: str):
    return finite(F.when(F.col(c).rlike(PADDED_DECIMAL), strip_blanks(c).try_cast("double")))


def coordinates() -> tuple[Column, Column]:
    """``latitude`` and ``longitude`` texts as numbers; null if unreadable or out of range."""
    lat, lon = _finite_decimal("latitude"), _finite_decimal("longitude")
    return F.when(lat.between(-90, 90), lat), F.when(lon.between(-180, 180), lon)


def typed_daily(daily: DataFrame) -> DataFrame:
    """Daily rows with date_local as a date and first_max_value, latitude and
    longitude as finite numbers (failures null); other columns unchanged."""
    latitude, longitude = coordinates()
    return daily.withColumns({
        "date_local": valid_day("date_local"),
        "first_max_value": _finite_decimal("first_max_value"),
        "latitude": latitude,
        "longitude": longitude,
    })


_VALIDATED = ["state_code", "county_code", "site_num", "parameter_code", "poc",
              "sample_duration", "parameter_name", "county_name", "city_name",
              "date_local", "latitude", "longitude", "first_max_value"]


def daily_validate(daily: DataFrame) -> DataFrame:
    """Type the daily rows and give each its first failure: 'bad_date',
    'bad_value' or 'bad_coordinates' (null for a valid row)."""
    return _checked_daily(daily).drop("original")


def _checked_daily(daily: DataFrame) -> DataFrame:
    """Validated rows; ``original`` holds the text of the invalid ones."""
    typed = typed_daily(daily.withColumn("original", F.struct(*daily.columns)))
    reason = (F.when(F.col("date_local").isNull(), "bad_date")
              .when(F.col("first_max_value").isNull(), "bad_value")
              .when(F.col("latitude").isNull() | F.col("longitude").isNull(), "bad_coordinates"))
    return typed.select(*_VALIDATED, reason.isNull().alias("valid"), reason.alias("reason"),
                        F.when(reason.isNotNull(), F.col("original")).alias("original"))


def validate_to_tables(daily: DataFrame, folder: str) -> DataFrame:
    """Write valid rows as a typed table and the others, with their reason and
    original text, to a quarantine; returns every row as read back from both."""
    return write_checked(_checked_daily(daily), folder)


def curate_by_year(spark: SparkSession, daily: DataFrame, processed_zone: str) -> DataFrame:
    """Write the typed processed zone as one folder per calendar year (null
    dates in a folder of their own) and return rows per folder read back.

    Reading with a filter on ``year`` then lists only that year's folder.
    """
    typed = typed_daily(curate_columns(daily)).withColumn("year", F.year("date_local"))
    # No shuffle by year: with 34 years that would give a few huge tasks.
    # Each task sorts its rows by year and writes one file per year it holds.
    (typed.sortWithinPartitions("year").write.mode("overwrite")
     .partitionBy("year").parquet(processed_zone))
    back = spark.read.parquet(processed_zone)
    return back.groupBy("year").agg(F.count(F.lit(1)).alias("row_count"))


# -- DuckDB statements of the same results --------------------------------------
_KEPT = ", ".join(c for c in DAILY_COLUMNS if c not in CURATION_DROPPED)
_DAY = day_sql("date_local")


def _finite_decimal_sql(col: str) -> str:
    stripped = rf"regexp_replace({col}, '^[ \t]+|[ \t]+$', '', 'g')"
    value = (rf"(CASE WHEN regexp_full_match({col}, '[ \t]*{DECIMAL_PATTERN}[ \t]*') "
             rf"THEN TRY_CAST({stripped} AS DOUBLE) END)")
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def coordinates_sql(col: str) -> str:
    """Latitude or longitude text as a number in its range, else null."""
    most = 90 if col == "latitude" else 180
    return f"(CASE WHEN {_finite_decimal_sql(col)} BETWEEN -{most} AND {most} THEN {_finite_decimal_sql(col)} END)"


RAW_INGEST_SQL = f"SELECT {', '.join(DAILY_COLUMNS)} FROM daily_summary"
CURATE_DAILY_SQL = f"SELECT {_KEPT} FROM daily_summary"
CURATE_BY_YEAR_SQL = f"""
SELECT CAST(year({_DAY}) AS INTEGER) AS year, count(*) AS row_count FROM daily_summary GROUP BY 1
"""
DAILY_VALIDATE_SQL = f"""
SELECT state_code, county_code, site_num, parameter_code, poc, sample_duration, parameter_name,
       county_name, city_name, d AS date_local, la AS latitude, lo AS longitude,
       v AS first_max_value, reason IS NULL AS valid, reason
FROM (SELECT *, CASE WHEN d IS NULL THEN 'bad_date' WHEN v IS NULL THEN 'bad_value'
                     WHEN la IS NULL OR lo IS NULL THEN 'bad_coordinates' END AS reason
      FROM (SELECT *, {_DAY} AS d, {_finite_decimal_sql('first_max_value')} AS v,
              CASE WHEN {_finite_decimal_sql('latitude')} BETWEEN -90 AND 90
                   THEN {_finite_decimal_sql('latitude')} END AS la,
              CASE WHEN {_finite_decimal_sql('longitude')} BETWEEN -180 AND 180
                   THEN {_finite_decimal_sql('longitude')} END AS lo
            FROM daily_summary))
"""
