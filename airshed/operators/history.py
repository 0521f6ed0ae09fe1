"""Reading history in tiers: recent readings one by one, older ones as hourly and then daily values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.messages import DECODED_READINGS_SQL
from airshed.functions.values import SECONDS_PER_DAY, SECONDS_PER_HOUR, utc_day
from airshed.operators.readings import MISSING_VALUE, valid_value

#: Age in days up to which readings are kept one by one, and then by hour.
READING_DAYS, HOUR_DAYS = 30, 90

SERIES = ["pollutant_location_id", "pollutant_parameter"]


def single_readings(decoded: DataFrame) -> DataFrame:
    """Each usable reading as a history row of its own."""
    value = valid_value()
    usable = decoded.where(~F.col("corrupt") & F.col("pollutant_location_id").isNotNull()
                           & F.col("pollutant_date").isNotNull() & value.isNotNull())
    return usable.select(*SERIES, F.col("pollutant_date").alias("start"), F.lit(1).cast("long").alias("readings"),
                         value.alias("min_value"), value.alias("max_value"), value.alias("total"))


def in_tiers(rows: DataFrame, today: int, reading_days: int = READING_DAYS, hour_days: int = HOUR_DAYS) -> DataFrame:
    """History rows, new and old, in the tiers of their age on ``today`` (days since 1970, UTC).

    Counts, sums and extremes of readings, hours and days add up alike, so rows
    that have aged and readings that come late join what their hour or day
    already has.
    """
    age = F.lit(today) - F.unix_date(utc_day("start"))
    tier = F.when(age <= reading_days, "reading").when(age <= hour_days, "hour").otherwise("day")
    rows = rows.select(tier.alias("tier"), *SERIES, "start", "readings", "min_value", "max_value", "total")

    def begin(seconds: int) -> Column:
        at = F.unix_seconds("start")
        return F.timestamp_seconds(at - F.pmod(at, F.lit(seconds)))

    whole = F.when(F.col("tier") == "hour", begin(SECONDS_PER_HOUR)).otherwise(begin(SECONDS_PER_DAY))
    older = rows.where("tier <> 'reading'").withColumn("start", whole).groupBy("tier", *SERIES, "start").agg(
        F.sum("readings").alias("readings"), F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"), F.sum("total").alias("total"))
    return rows.where("tier = 'reading'").unionByName(older)


def with_means(history: DataFrame) -> DataFrame:
    """The history with mean values in place of sums."""
    return history.withColumn("mean_value", F.col("total") / F.col("readings")).drop("total")


# DuckDB: all readings put into tiers at once.
READING_HISTORY_TIERS_SQL = f"""
WITH r AS (
  SELECT *, date_diff('day', CAST(pollutant_date AS DATE),
                      (SELECT CAST(max("timestamp") AS DATE) FROM reading_messages)) AS age
  FROM {DECODED_READINGS_SQL}
  WHERE NOT corrupt AND pollutant_location_id IS NOT NULL AND pollutant_date IS NOT NULL
    AND pollutant_value <> {MISSING_VALUE})
SELECT 'reading' AS tier, pollutant_location_id, pollutant_parameter, pollutant_date AS start, 1 AS readings,
  pollutant_value AS min_value, pollutant_value AS max_value, pollutant_value AS mean_value
FROM r WHERE age <= {READING_DAYS}
UNION ALL
SELECT CASE WHEN age <= {HOUR_DAYS} THEN 'hour' ELSE 'day' END AS tier, pollutant_location_id, pollutant_parameter,
  CASE WHEN age <= {HOUR_DAYS} THEN date_trunc('hour', pollutant_date) ELSE date_trunc('day', pollutant_date) END AS start,
  count(*), min(pollutant_value), max(pollutant_value), avg(pollutant_value)
FROM r WHERE age > {READING_DAYS} GROUP BY 1, 2, 3, 4
"""
