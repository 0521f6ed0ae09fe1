"""Aggregates over decoded readings.

Every function takes decoded readings (see
:func:`airshed.functions.messages.decode_readings`) as a batch or a
streaming DataFrame and returns the same kind, so one definition serves the
batch check and the running stream.  Groups keyed by an exact reading
timestamp never expire (late records always count); the windowed ones
are made of parts that micro-batches leave behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.messages import DECODED_READINGS_SQL
from airshed.functions.values import utc_day, utc_hour, utc_hour_start
from airshed.schemas import READING_NAMES

# Alert thresholds per pollutant code for the reading stream, in the unit
# the sensors report (µg/m³ for particles, ppm for o3 and co, ppb for no2
# and so2); screening values of our choosing.
DEFAULT_ALERT_THRESHOLDS = {
    "pm25": 35.0,
    "pm10": 150.0,
    "o3": 0.070,
    "no2": 100.0,
    "so2": 75.0,
    "co": 9.0,
}

MISSING_VALUE = -999.0


def valid_value() -> F.Column:
    """The reading value unless it is null or the -999 sentinel."""
    v = F.col("pollutant_value")
    return F.when(v != MISSING_VALUE, v)


def linear_aqi(readings: DataFrame, scale: float = 100.0, divisor: float = 50.0) -> DataFrame:
    """Attach the linear index (value * 100) / 50 to every reading.

    Not a regulatory AQI: no breakpoints, units or cap; computed in double
    in that order.
    """
    return readings.withColumn("aqi", (F.col("pollutant_value") * scale) / divisor)


def stream_peak(readings: DataFrame) -> DataFrame:
    """Largest value per reading timestamp, all pollutants mixed."""
    return readings.groupBy("pollutant_date").agg(F.max("pollutant_value").alias("concentration"))


def stream_average(readings: DataFrame, keep_parameter: bool = False) -> DataFrame:
    """Mean value per reading timestamp and pollutant; the pollutant is
    dropped from the output unless ``keep_parameter`` (a sink that upserts
    needs it as part of the key)."""
    means = (readings.groupBy("pollutant_date", "pollutant_parameter")
             .agg(F.avg("pollutant_value").alias("concentration")))
    return means if keep_parameter else means.drop("pollutant_parameter")


def stream_reading_count(readings: DataFrame) -> DataFrame:
    """Records per reading timestamp, corrupt and repeated ones included."""
    return readings.groupBy("pollutant_date").agg(F.count(F.lit(1)).alias("aqi_count"))


def stream_dominant_pollutant(readings: DataFrame) -> DataFrame:
    """Per reading timestamp the greatest reading by (value, parameter,
    unit), nulls lowest, with its parameter and unit."""
    best = readings.groupBy("pollutant_date").agg(
        F.max(F.struct("pollutant_value", "pollutant_parameter", "pollutant_unit")).alias("_b"))
    return best.select("pollutant_date", F.col("_b.pollutant_parameter").alias("pollutant_parameter"),
                       F.col("_b.pollutant_unit").alias("pollutant_unit"),
                       F.col("_b.pollutant_value").alias("concentration"))


def stream_aqi_summary(readings: DataFrame) -> DataFrame:
    """Peak linear index and record count per reading timestamp."""
    return (linear_aqi(readings).groupBy("pollutant_date")
            .agg(F.max("aqi").alias("max_aqi"), F.count(F.lit(1)).alias("aqi_count")))


def pollutant_first_unit(readings: DataFrame) -> DataFrame:
    """One unit seen with each pollutant code (any of them)."""
    return readings.groupBy("pollutant_parameter").agg(
        F.first("pollutant_unit").alias("pollutant_unit"))


def stream_location_stats(readings: DataFrame) -> DataFrame:
    """Running count, valid count, min, max and mean per location and pollutant."""
    v = valid_value()
    return readings.groupBy("pollutant_location_id", "pollutant_parameter").agg(
        F.count(F.lit(1)).alias("readings"), F.count(v).alias("valid_values"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"), F.avg(v).alias("mean_value"))


def stream_location_latest(readings: DataFrame) -> DataFrame:
    """The most recent reading per location and pollutant (later event time,
    then broker time, partition and offset win)."""
    rows = readings.where(~F.col("corrupt") & F.col("pollutant_date").isNotNull()
                          & F.col("pollutant_location_id").isNotNull())
    latest = rows.groupBy("pollutant_location_id", "pollutant_parameter").agg(
        F.max(F.struct("pollutant_date", "timestamp", "partition", "offset",
                       "pollutant_value", "pollutant_unit")).alias("_l"))
    return latest.select("pollutant_location_id", "pollutant_parameter",
                         F.col("_l.pollutant_value").alias("pollutant_value"),
                         F.col("_l.pollutant_unit").alias("pollutant_unit"),
                         F.col("_l.pollutant_date").alias("pollutant_date"),
                         F.col("_l.timestamp").alias("timestamp"))


def stream_first_seen(readings: DataFrame) -> DataFrame:
    """When each location first appeared: least broker time, least event
    time and the number of its records."""
    rows = readings.where(F.col("pollutant_location_id").isNotNull())
    return rows.groupBy("pollutant_location_id").agg(
        F.min("timestamp").alias("first_timestamp"), F.min("pollutant_date").alias("first_event"),
        F.count(F.lit(1)).alias("records"))


def stream_late_readings(readings: DataFrame, late_seconds: int = 7200) -> DataFrame:
    """Per UTC day of broker time: records, dated records, records more than
    ``late_seconds`` behind their event time, and the largest delay."""
    delay_us = F.unix_micros("timestamp") - F.unix_micros("pollutant_date")
    rows = readings.select(utc_day("timestamp").alias("broker_day"), delay_us.alias("_d"))
    counted = rows.groupBy("broker_day").agg(
        F.count(F.lit(1)).alias("records"), F.count("_d").alias("dated"),
        F.count(F.when(F.col("_d") > late_seconds * 1_000_000, 1)).alias("late"),
        F.max("_d").alias("_max"))
    # Whole seconds of the largest delay, rounded down.
    return counted.select("broker_day", "records", "dated", "late",
                          F.floor(F.col("_max") / 1_000_000).cast("long")
                          .alias("max_delay_seconds"))


def stream_corrupt_rate(readings: DataFrame) -> DataFrame:
    """Per UTC hour of broker time: records, corrupt records, header lines
    sent as data and the corrupt share."""
    rows = readings.select(utc_hour_start("timestamp").alias("hour_start"), "corrupt",
                           F.col("line").startswith("location_id,").alias("_hdr"))
    counted = rows.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("corrupt"), 1)).alias("corrupt"),
        F.count(F.when(F.col("_hdr"), 1)).alias("header_lines"))
    return counted.withColumn("corrupt_share", F.col("corrupt") / F.col("records"))


def approx_distinct_locations_per_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of event time: records and an estimate of distinct
    location ids (HyperLogLog++, relative standard deviation ``rsd``)."""
    rows = readings.where(F.col("pollutant_date").isNotNull()
                          & F.col("pollutant_location_id").isNotNull())
    counted = rows.groupBy(utc_day("pollutant_date").alias("day")).agg(
        F.count(F.lit(1)).alias("exact_records"),
        F.approx_count_distinct("pollutant_location_id", rsd).alias("_est"))
    return counted.select("day", "exact_records", F.col("_est").cast("double")
                          .alias("locations_estimate"))


def stream_exceedance_alerts(readings: DataFrame,
                             thresholds: dict[str, float] | None = None) -> DataFrame:
    """One alert per non-corrupt reading whose valid value exceeds its
    pollutant's threshold (a stateless filter)."""
    thresholds = DEFAULT_ALERT_THRESHOLDS if thresholds is None else thresholds
    pairs = []
    for name, value in sorted(thresholds.items()):
        pairs += [F.lit(name), F.lit(float(value))]
    limit = F.create_map(*pairs)[F.col("pollutant_parameter")]
    rows = readings.where(~F.col("corrupt")
                          & F.col("pollutant_parameter").isin(list(thresholds)))
    return rows.where(valid_value() > limit).select(
        "partition", "offset", "pollutant_location_id", "pollutant_parameter",
        "pollutant_value", "pollutant_date", limit.alias("threshold"))


def rollup_parts(readings: DataFrame) -> DataFrame:
    """The distinct valid readings that daily summary rows are made of."""
    rows = readings.where(~F.col("corrupt") & F.col("pollutant_date").isNotNull()
                          & F.col("pollutant_location_id").isNotNull()
                          & valid_value().isNotNull())
    return rows.select("line", "pollutant_location_id", "pollutant_parameter", "pollutant_date",
                       "pollutant_value").dropDuplicates(["line"])


def readings_daily_rollup(parts: DataFrame) -> DataFrame:
    """Daily summary rows per location, pollutant and UTC day from
    :func:`rollup_parts`: distinct readings, their mean and maximum and the
    UTC hour of the earliest maximum.  Repeated deliveries (same line) count once."""
    return _daily_rollup(parts.dropDuplicates(["line"]))


def _daily_rollup(rows: DataFrame) -> DataFrame:
    agg = rows.groupBy("pollutant_location_id", "pollutant_parameter",
                       utc_day("pollutant_date").alias("day")).agg(
        F.count(F.lit(1)).alias("observation_count"),
        F.avg("pollutant_value").alias("arithmetic_mean"),
        F.min(F.struct((-F.col("pollutant_value")).alias("neg"),
                       F.col("pollutant_date").alias("t"))).alias("_m"))
    return agg.select("pollutant_location_id", "pollutant_parameter", "day",
                      "observation_count", "arithmetic_mean",
                      (-F.col("_m.neg")).alias("first_max_value"),
                      utc_hour("_m.t").alias("first_max_hour"))


# -- windowed aggregates from parts ------------------------------------------
# A stream turns each micro-batch into parts: counts and sums per window.  Parts
# add up in any order, so late readings count and no state is kept.
def daily_parts(readings: DataFrame) -> DataFrame:
    """Sum and number of values per UTC day and pollutant."""
    rows = readings.where(F.col("pollutant_date").isNotNull())
    return rows.groupBy(F.window("pollutant_date", "1 day").start.alias("day_start"),
                        "pollutant_parameter").agg(
        F.sum("pollutant_value").alias("total"), F.count("pollutant_value").alias("valid_values"))


def stream_daily_average(parts: DataFrame) -> DataFrame:
    """Mean value per UTC day and pollutant, from :func:`daily_parts`."""
    return parts.groupBy("day_start", "pollutant_parameter").agg(_mean().alias("concentration"))


def hourly_parts(readings: DataFrame) -> DataFrame:
    """Readings, sum and number of valid values per UTC hour, city, location and pollutant."""
    rows = readings.where(F.col("pollutant_date").isNotNull())
    return rows.groupBy(F.window("pollutant_date", "1 hour").start.alias("window_start"),
                        "pollutant_city", "pollutant_location_id", "pollutant_parameter").agg(
        F.count(F.lit(1)).alias("readings"), F.sum(valid_value()).alias("total"),
        F.count(valid_value()).alias("valid_values"))


def stream_hourly_window(parts: DataFrame) -> DataFrame:
    """Readings and mean valid value per UTC hour, city and pollutant, from :func:`hourly_parts`."""
    return parts.groupBy("window_start", "pollutant_city", "pollutant_parameter").agg(
        F.sum("readings").alias("readings"), _mean().alias("mean_value"))


def stream_sliding_24h(parts: DataFrame) -> DataFrame:
    """Rolling 24-hour readings and mean valid value per location and
    pollutant, one window starting at every whole UTC hour, from :func:`hourly_parts`.

    Hours are added up first, and only these sums go to their 24 windows.
    """
    key = ["pollutant_location_id", "pollutant_parameter"]
    sums = sliding_sums(parts).groupBy("window_start", *key).agg(
        F.sum("readings").alias("readings"), _mean().alias("mean_value"))
    return sums.select("window_start", (F.col("window_start") + F.expr("INTERVAL 24 HOURS"))
                       .alias("window_end"), *key, "readings", "mean_value")


def sliding_sums(parts: DataFrame) -> DataFrame:
    """The sums of each hour, per location and pollutant, once for each of the 24 windows it lies in."""
    key = ["pollutant_location_id", "pollutant_parameter"]
    hours = parts.where(F.col("pollutant_location_id").isNotNull()).groupBy("window_start", *key).agg(
        *(F.sum(c).alias(c) for c in ("readings", "total", "valid_values")))
    hour = F.expr("INTERVAL 1 HOUR")
    starts = F.sequence(F.col("window_start") - F.expr("INTERVAL 23 HOURS"), F.col("window_start"), hour)
    return hours.withColumn("window_start", F.explode(starts))


def session_parts(readings: DataFrame) -> DataFrame:
    """Readings per location and event time."""
    rows = readings.where(F.col("pollutant_date").isNotNull()
                          & F.col("pollutant_location_id").isNotNull())
    return rows.groupBy("pollutant_location_id", "pollutant_date").agg(
        F.count(F.lit(1)).alias("readings"))


def stream_sensor_sessions(parts: DataFrame, gap_seconds: int = 7200) -> DataFrame:
    """Activity sessions per location from :func:`session_parts`: runs of event
    times each less than ``gap_seconds`` after the previous one; a session ends
    ``gap_seconds`` after its last reading.

    Spark's session windows also merge a reading that comes exactly one gap
    after the previous one, so the window gap is one microsecond shorter and
    the microsecond is added back to the session end.
    """
    gap = f"{gap_seconds * 1_000_000 - 1} microseconds"
    agg = parts.groupBy(F.session_window("pollutant_date", gap).alias("s"),
                        "pollutant_location_id").agg(F.sum("readings").alias("readings"))
    return agg.select("pollutant_location_id", F.col("s.start").alias("session_start"),
                      (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
                      "readings")


def _mean():
    """The mean of the values that parts have summed; null if there were none."""
    count = F.sum("valid_values")
    return F.when(count > 0, F.sum("total") / count)


# -- DuckDB statements over the decoded topic ---------------------------------
def _sql_map(thresholds: dict[str, float]) -> str:
    return "MAP {" + ", ".join(f"'{k}': CAST({float(v)!r} AS DOUBLE)"
                               for k, v in sorted(thresholds.items())) + "}"


_D = DECODED_READINGS_SQL
_VALID = "(CASE WHEN pollutant_value <> -999 THEN pollutant_value END)"

LINEAR_AQI_SQL = f"""
SELECT "partition", "offset", pollutant_date, pollutant_value,
       (pollutant_value * 100) / 50 AS aqi FROM {_D}
"""
STREAM_PEAK_SQL = f"""
SELECT pollutant_date, max(pollutant_value) AS concentration FROM {_D} GROUP BY pollutant_date
"""
STREAM_SINK_UPSERT_SQL = STREAM_PEAK_SQL
STREAM_AVERAGE_SQL = f"""
SELECT pollutant_date, avg(pollutant_value) AS concentration FROM {_D}
GROUP BY pollutant_date, pollutant_parameter
"""
STREAM_READING_COUNT_SQL = f"""
SELECT pollutant_date, count(*) AS aqi_count FROM {_D} GROUP BY pollutant_date
"""
STREAM_DOMINANT_POLLUTANT_SQL = f"""
SELECT pollutant_date, pollutant_parameter, pollutant_unit, pollutant_value AS concentration
FROM (SELECT *, row_number() OVER (PARTITION BY pollutant_date ORDER BY
        pollutant_value DESC NULLS LAST, pollutant_parameter DESC NULLS LAST,
        pollutant_unit DESC NULLS LAST) AS r FROM {_D})
WHERE r = 1
"""
STREAM_AQI_SUMMARY_SQL = f"""
SELECT pollutant_date, max((pollutant_value * 100) / 50) AS max_aqi, count(*) AS aqi_count
FROM {_D} GROUP BY pollutant_date
"""
STREAM_LOCATION_STATS_SQL = f"""
SELECT pollutant_location_id, pollutant_parameter, count(*) AS readings,
       count({_VALID}) AS valid_values, min({_VALID}) AS min_value, max({_VALID}) AS max_value,
       avg({_VALID}) AS mean_value
FROM {_D} GROUP BY pollutant_location_id, pollutant_parameter
"""
STREAM_LOCATION_LATEST_SQL = f"""
SELECT pollutant_location_id, pollutant_parameter, pollutant_value, pollutant_unit,
       pollutant_date, "timestamp"
FROM (SELECT *, row_number() OVER (PARTITION BY pollutant_location_id, pollutant_parameter
        ORDER BY pollutant_date DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) AS r
      FROM {_D} WHERE NOT corrupt AND pollutant_date IS NOT NULL
        AND pollutant_location_id IS NOT NULL)
WHERE r = 1
"""
STREAM_FIRST_SEEN_SQL = f"""
SELECT pollutant_location_id, min("timestamp") AS first_timestamp,
       min(pollutant_date) AS first_event, count(*) AS records
FROM {_D} WHERE pollutant_location_id IS NOT NULL GROUP BY pollutant_location_id
"""
STREAM_LATE_READINGS_SQL = f"""
SELECT CAST("timestamp" AS DATE) AS broker_day, count(*) AS records, count(d) AS dated,
       count(*) FILTER (WHERE d > 7200000000) AS late,
       CAST(floor(max(d) / 1000000) AS BIGINT) AS max_delay_seconds
FROM (SELECT "timestamp", epoch_us("timestamp") - epoch_us(pollutant_date) AS d FROM {_D})
GROUP BY 1
"""
STREAM_CORRUPT_RATE_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS hour_start, count(*) AS records,
       count(*) FILTER (WHERE corrupt) AS corrupt,
       count(*) FILTER (WHERE starts_with(line, 'location_id,')) AS header_lines,
       count(*) FILTER (WHERE corrupt) / count(*) AS corrupt_share
FROM {_D} GROUP BY 1
"""
STREAM_EXCEEDANCE_ALERTS_SQL = f"""
SELECT "partition", "offset", pollutant_location_id, pollutant_parameter, pollutant_value,
       pollutant_date, {_sql_map(DEFAULT_ALERT_THRESHOLDS)}[pollutant_parameter] AS threshold
FROM {_D}
WHERE NOT corrupt AND {_VALID} > {_sql_map(DEFAULT_ALERT_THRESHOLDS)}[pollutant_parameter]
"""
READINGS_DAILY_ROLLUP_SQL = f"""
SELECT pollutant_location_id, pollutant_parameter, CAST(pollutant_date AS DATE) AS day,
       count(*) AS observation_count, avg(pollutant_value) AS arithmetic_mean,
       max(pollutant_value) AS first_max_value,
       CAST(hour(arg_min(pollutant_date, (-pollutant_value, pollutant_date))) AS INTEGER)
         AS first_max_hour
FROM (SELECT DISTINCT ON (line) * FROM {_D}
      WHERE NOT corrupt AND pollutant_date IS NOT NULL AND pollutant_location_id IS NOT NULL
        AND {_VALID} IS NOT NULL)
GROUP BY ALL
"""
STREAM_DAILY_AVERAGE_SQL = f"""
SELECT date_trunc('day', pollutant_date) AS day_start, pollutant_parameter,
       avg(pollutant_value) AS concentration
FROM {_D} WHERE pollutant_date IS NOT NULL GROUP BY ALL
"""
STREAM_HOURLY_WINDOW_SQL = f"""
SELECT date_trunc('hour', pollutant_date) AS window_start, pollutant_city, pollutant_parameter,
       count(*) AS readings, avg({_VALID}) AS mean_value
FROM {_D} WHERE pollutant_date IS NOT NULL GROUP BY ALL
"""
STREAM_SLIDING_24H_SQL = f"""
SELECT ws AS window_start, ws + INTERVAL 24 HOUR AS window_end, pollutant_location_id,
       pollutant_parameter, count(*) AS readings, avg({_VALID}) AS mean_value
FROM (SELECT *, date_trunc('hour', pollutant_date) - k * INTERVAL 1 HOUR AS ws
      FROM {_D}, range(24) AS r(k)
      WHERE pollutant_date IS NOT NULL AND pollutant_location_id IS NOT NULL)
GROUP BY ALL
"""
STREAM_SENSOR_SESSIONS_SQL = f"""
SELECT pollutant_location_id, min(pollutant_date) AS session_start,
       max(pollutant_date) + INTERVAL 2 HOUR AS session_end, count(*) AS readings
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR pollutant_date - prev >= INTERVAL 2 HOUR
                    THEN 1 ELSE 0 END) OVER (PARTITION BY pollutant_location_id
                    ORDER BY pollutant_date ROWS UNBOUNDED PRECEDING) AS s
      FROM (SELECT *, lag(pollutant_date) OVER (PARTITION BY pollutant_location_id
                    ORDER BY pollutant_date) AS prev
            FROM {_D} WHERE pollutant_date IS NOT NULL AND pollutant_location_id IS NOT NULL))
GROUP BY pollutant_location_id, s
"""
READINGS_LANDING_SQL = f"""
SELECT "partition", "offset", "timestamp", {', '.join(READING_NAMES)} FROM {_D} WHERE NOT corrupt
"""
STREAM_REPORTS_SQL = f"""
SELECT 'stream_peak' AS table_name, count(*) AS row_count
FROM (SELECT DISTINCT pollutant_date FROM {_D})
UNION ALL
SELECT 'stream_average', count(*)
FROM (SELECT DISTINCT pollutant_date, pollutant_parameter FROM {_D})
UNION ALL
SELECT 'stream_reading_count', count(*) FROM (SELECT DISTINCT pollutant_date FROM {_D})
"""
STREAM_DEDUPE_SQL = """
SELECT "partition", "offset", CAST(timezone('UTC', "timestamp") AS TIMESTAMP) AS "timestamp",
       decode(value) AS value
FROM (SELECT *, lag("timestamp") OVER (PARTITION BY key, value
        ORDER BY "timestamp", "partition", "offset") AS prev FROM reading_messages)
WHERE prev IS NULL OR "timestamp" - prev > INTERVAL 1 HOUR
"""
