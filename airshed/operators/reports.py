"""The nine daily reports, three report variants and two per-row window views.

Each report takes the daily rows (text columns, as landed or curated) and
returns a DataFrame.  The measure of every report is ``first_max_value``;
``v`` below is that text read as a double by :func:`measure`.  Nothing is
filtered, so null names form their own groups, null measures are skipped,
and a NaN measure makes its group's sum or mean NaN.

Ordering rules for the top-k reports: measure descending with NaN above
every number and null last, ties by the group key ascending with null last.
Spark plans ``orderBy(...).limit(k)`` as a single ``TakeOrderedAndProject``:
each task keeps its own k best rows, so only k rows per task cross the
network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.values import measure, valid_day, year_text
from airshed.operators.running import running_aggregates
from airshed.operators.sqltext import DAY, V, measure_sql

# Result table each report replaces in the result store.
REPORT_TABLES = {
    "city_pollutant_totals": "pollutants_in_cities",
    "city_yearly_average": "average_yearly_concentration",
    "top_cities": "five_cities_with_the_most_pollutant_air",
    "top_location": "lat_long_of_the_most_pollutant_place",
    "max_daily_pollutants": "max_measurements",
    "top_years": "years_with_the_most_pollutions",
    "county_record_counts": "country_with_most_cities_pollutant",
    "county_average": "pollution_by_country",
    "county_pollutant_range": "top_10_countries_with_biggest_pollution_difference",
}


def _v(df: DataFrame) -> DataFrame:
    return df.withColumn("v", measure("first_max_value"))


def city_pollutant_totals(daily: DataFrame) -> DataFrame:
    """Sum of v per city and pollutant."""
    return (_v(daily).groupBy("city_name", "parameter_name")
            .agg(F.sum("v").alias("total_concentration")))


CITY_POLLUTANT_TOTALS_SQL = f"""
SELECT city_name, parameter_name, sum({V}) AS total_concentration
FROM daily_summary GROUP BY city_name, parameter_name
"""


def city_yearly_average(daily: DataFrame) -> DataFrame:
    """Mean of v per city, pollutant and calendar year of a valid day."""
    return (_v(daily)
            .withColumn("year", F.year(valid_day("date_local")))
            .groupBy("city_name", "parameter_name", "year")
            .agg(F.avg("v").alias("average_pollution")))


CITY_YEARLY_AVERAGE_SQL = f"""
SELECT city_name, parameter_name, CAST(year({DAY}) AS INTEGER) AS year,
       avg({V}) AS average_pollution
FROM daily_summary GROUP BY ALL
"""


def top_cities(daily: DataFrame, k: int = 5) -> DataFrame:
    """The k cities with the largest total v over all pollutants."""
    totals = _v(daily).groupBy("city_name").agg(F.sum("v").alias("total_concentration"))
    return (totals.orderBy(F.desc_nulls_last("total_concentration"),
                           F.asc_nulls_last("city_name"))
            .limit(k))


TOP_CITIES_SQL = f"""
SELECT city_name, sum({V}) AS total_concentration
FROM daily_summary GROUP BY city_name
ORDER BY total_concentration DESC NULLS LAST, city_name ASC NULLS LAST LIMIT 5
"""


def top_location(daily: DataFrame) -> DataFrame:
    """The coordinate pair (as text) with the largest total v."""
    totals = (_v(daily).groupBy("latitude", "longitude")
              .agg(F.sum("v").alias("total_concentration")))
    return (totals.orderBy(F.desc_nulls_last("total_concentration"),
                           F.asc_nulls_last("latitude"), F.asc_nulls_last("longitude"))
            .limit(1))


TOP_LOCATION_SQL = f"""
SELECT latitude, longitude, sum({V}) AS total_concentration
FROM daily_summary GROUP BY latitude, longitude
ORDER BY total_concentration DESC NULLS LAST, latitude ASC NULLS LAST,
         longitude ASC NULLS LAST LIMIT 1
"""


def max_daily_pollutants(daily: DataFrame) -> DataFrame:
    """The largest number of distinct pollutants on any date (date as text).

    One row always; null on empty input.
    """
    per_date = (daily.groupBy("date_local")
                .agg(F.count_distinct("parameter_name").alias("measurements_num")))
    return per_date.agg(F.max("measurements_num").alias("max_measurements"))


MAX_DAILY_POLLUTANTS_SQL = """
SELECT max(n) AS max_measurements FROM (
  SELECT date_local, count(DISTINCT parameter_name) AS n FROM daily_summary GROUP BY date_local)
"""


def top_years(daily: DataFrame, k: int = 20) -> DataFrame:
    """The k years (text before the first '-') with the highest mean v."""
    means = (_v(daily).withColumn("year", year_text("date_local"))
             .groupBy("year").agg(F.avg("v").alias("average_pollution")))
    return (means.orderBy(F.desc_nulls_last("average_pollution"), F.asc_nulls_last("year"))
            .limit(k))


TOP_YEARS_SQL = f"""
SELECT split_part(date_local, '-', 1) AS year, avg({V}) AS average_pollution
FROM daily_summary GROUP BY 1
ORDER BY average_pollution DESC NULLS LAST, year ASC NULLS LAST LIMIT 20
"""


def county_record_counts(daily: DataFrame) -> DataFrame:
    """Rows per county, listed by county name with null first."""
    return (daily.groupBy("county_name").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.asc_nulls_first("county_name")))


COUNTY_RECORD_COUNTS_SQL = """
SELECT county_name, count(*) AS count FROM daily_summary GROUP BY county_name
ORDER BY county_name ASC NULLS FIRST
"""


def county_average(daily: DataFrame) -> DataFrame:
    """Mean v per county over all pollutants, listed by county name."""
    return (_v(daily).groupBy("county_name").agg(F.avg("v").alias("average_pollution"))
            .orderBy(F.asc_nulls_first("county_name")))


COUNTY_AVERAGE_SQL = f"""
SELECT county_name, avg({V}) AS average_pollution FROM daily_summary GROUP BY county_name
ORDER BY county_name ASC NULLS FIRST
"""


def county_pollutant_range(daily: DataFrame) -> DataFrame:
    """Largest and smallest measure text per county and pollutant, compared
    as text by code points, and their difference read as numbers.

    Every group is kept.  With typed (numeric) input the comparison is
    numeric instead, since min and max follow the column's own type.
    """
    ranges = (daily.groupBy("county_name", "parameter_name")
              .agg(F.max("first_max_value").alias("max_concentration"),
                   F.min("first_max_value").alias("min_concentration")))
    return ranges.withColumn(
        "concentration_diff",
        measure(F.col("max_concentration").cast("string"))
        - measure(F.col("min_concentration").cast("string")))


COUNTY_POLLUTANT_RANGE_SQL = f"""
SELECT county_name, parameter_name,
       max(first_max_value COLLATE "binary") AS max_concentration,
       min(first_max_value COLLATE "binary") AS min_concentration,
       {measure_sql('max(first_max_value COLLATE "binary")')}
         - {measure_sql('min(first_max_value COLLATE "binary")')} AS concentration_diff
FROM daily_summary GROUP BY county_name, parameter_name
"""


def top_pollution_ranges(daily: DataFrame, k: int = 10) -> DataFrame:
    """The k county and pollutant pairs with the widest numeric range of v."""
    ranges = (_v(daily).groupBy("county_name", "parameter_name")
              .agg(F.max("v").alias("max_concentration"),
                   F.min("v").alias("min_concentration"))
              .withColumn("concentration_diff",
                          F.col("max_concentration") - F.col("min_concentration")))
    return (ranges.orderBy(F.desc_nulls_last("concentration_diff"),
                           F.asc_nulls_last("county_name"), F.asc_nulls_last("parameter_name"))
            .limit(k))


TOP_POLLUTION_RANGES_SQL = f"""
SELECT county_name, parameter_name, max(v) AS max_concentration, min(v) AS min_concentration,
       max(v) - min(v) AS concentration_diff
FROM (SELECT *, {V} AS v FROM daily_summary) GROUP BY county_name, parameter_name
ORDER BY concentration_diff DESC NULLS LAST, county_name ASC NULLS LAST,
         parameter_name ASC NULLS LAST LIMIT 10
"""


def county_pollutant_rank(daily: DataFrame) -> DataFrame:
    """Counties ranked by mean v within each pollutant (1, 1, 3 on ties)."""
    means = (_v(daily).groupBy("county_name", "parameter_name")
             .agg(F.avg("v").alias("average_pollution")))
    w = Window.partitionBy("parameter_name").orderBy(F.desc_nulls_last("average_pollution"))
    return means.withColumn("county_rank", F.rank().over(w))


COUNTY_POLLUTANT_RANK_SQL = f"""
SELECT county_name, parameter_name, average_pollution,
       CAST(rank() OVER (PARTITION BY parameter_name
                         ORDER BY average_pollution DESC NULLS LAST) AS INTEGER) AS county_rank
FROM (SELECT county_name, parameter_name, avg({V}) AS average_pollution
      FROM daily_summary GROUP BY county_name, parameter_name)
"""


def county_running_average(daily: DataFrame) -> DataFrame:
    """Cumulative mean of v per county and pollutant in (day, v) order.

    One output row per input row.  A county can hold a large share of all
    rows, so the running sums are computed by range-partitioned prefix sums
    (:func:`running_aggregates`) rather than one window task per county.
    """
    rows = (_v(daily).select("county_name", "parameter_name",
                             valid_day("date_local").alias("day"), "v"))
    running = running_aggregates(
        rows, ["county_name", "parameter_name"],
        [F.asc_nulls_first("day"), F.asc_nulls_first("v")], ["day", "v"],
        sums={"v": F.col("v")}, counts={"v": F.col("v")})
    return running.select(
        "county_name", "parameter_name", "day",
        F.when(F.col("running_count_v") > 0,
               F.col("running_sum_v") / F.col("running_count_v")).alias("running_average"))


COUNTY_RUNNING_AVERAGE_SQL = f"""
SELECT county_name, parameter_name, day,
       avg(v) OVER (PARTITION BY county_name, parameter_name
                    ORDER BY day ASC NULLS FIRST, v ASC NULLS FIRST
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_average
FROM (SELECT county_name, parameter_name, {DAY} AS day, {V} AS v FROM daily_summary)
"""


def window_extremes(daily: DataFrame) -> DataFrame:
    """Every row with the largest and smallest measure text of its county
    and pollutant attached (compared as text, like ``county_pollutant_range``).

    The extremes are one aggregation per (county, pollutant) joined back by
    key, null matching null, rather than a window that would put a whole
    county in one task; the aggregate has one row per group, so adaptive
    execution broadcasts it when it is small.
    """
    rows = daily.select("county_name", "parameter_name", "first_max_value")
    ranges = rows.groupBy("county_name", "parameter_name").agg(
        F.max("first_max_value").alias("max_concentration"),
        F.min("first_max_value").alias("min_concentration"))
    ranges = ranges.select(F.col("county_name").alias("_c"), F.col("parameter_name").alias("_p"),
                           "max_concentration", "min_concentration")
    joined = rows.join(ranges, rows["county_name"].eqNullSafe(ranges["_c"])
                       & rows["parameter_name"].eqNullSafe(ranges["_p"]))
    return joined.drop("_c", "_p")


WINDOW_EXTREMES_SQL = """
SELECT county_name, parameter_name, first_max_value,
       max(first_max_value COLLATE "binary") OVER w AS max_concentration,
       min(first_max_value COLLATE "binary") OVER w AS min_concentration
FROM daily_summary WINDOW w AS (PARTITION BY county_name, parameter_name)
"""


def window_row_number(daily: DataFrame) -> DataFrame:
    """Every row numbered within its county and pollutant in ascending text
    order of the measure (nulls first).  Tied rows are identical in the
    output columns, so which of them gets which number does not matter.

    Numbers come from range-partitioned prefix counts, so a county holding
    a large share of the rows is numbered by many tasks.
    """
    rows = daily.select("county_name", "parameter_name", "first_max_value")
    numbered = running_aggregates(rows, ["county_name", "parameter_name"],
                                  [F.asc_nulls_first("first_max_value")])
    return numbered.withColumnRenamed("position", "row_number")


WINDOW_ROW_NUMBER_SQL = """
SELECT county_name, parameter_name, first_max_value,
       row_number() OVER (PARTITION BY county_name, parameter_name
                          ORDER BY first_max_value COLLATE "binary" ASC NULLS FIRST) AS row_number
FROM daily_summary
"""
