"""Approximate aggregates with stated error bounds.

They use Spark's sketches: HyperLogLog++ for distinct counts and the
Greenwald-Khanna quantile summary for percentiles.  Both are merged
partial-aggregation buffers of fixed size, so a group holding a third of
all rows costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.values import finite_measure


def approx_distinct_sites_per_state(daily: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per state name: exact rows and HyperLogLog++ estimates of distinct
    sites and distinct (site, pollutant code, instrument) series.  With a
    relative standard deviation of 1%, a 5% error is five deviations out."""
    site = F.concat_ws("\u0001", "state_code", "county_code", "site_num")
    series = F.concat_ws("\u0001", "state_code", "county_code", "site_num",
                         "parameter_code", "poc")
    counted = daily.groupBy("state_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(site, rsd).alias("_s"),
        F.approx_count_distinct(series, rsd).alias("_r"))
    return counted.select("state_name", "rows", F.col("_s").cast("double").alias("sites_estimate"),
                          F.col("_r").cast("double").alias("series_estimate"))


def approx_pollutant_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per pollutant: exact count of finite values and approximate median and
    98th percentile.  Each estimate is a value of the group whose rank is
    within n/accuracy of the target rank."""
    rows = daily.select("parameter_name", finite_measure("first_max_value").alias("v")) \
        .where(F.col("v").isNotNull())
    q = rows.groupBy("parameter_name").agg(
        F.count(F.lit(1)).alias("value_count"),
        F.percentile_approx("v", [0.5, 0.98], accuracy).alias("_q"))
    return q.select("parameter_name", "value_count", F.col("_q")[0].alias("median_estimate"),
                    F.col("_q")[1].alias("p98_estimate"))


def approx_top_locations(messages: DataFrame, k: int = 10) -> DataFrame:
    """The k message keys (location ids) sent most often.

    Counting by key is a partial aggregation whose map-side buffer holds one
    counter per distinct key a task sees, spilling to disk past its memory,
    so the hot key is collapsed before the shuffle.  The counts are exact,
    which is within any error bound; only the top k reach the Spark driver.
    """
    keyed = messages.where(F.col("key").isNotNull()).select(
        F.col("key").cast("string").alias("key"))
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("count_estimate"))
    top = counts.orderBy(F.desc("count_estimate"), F.asc("key")).limit(k)
    w = Window.orderBy(F.desc("count_estimate"), F.asc("key"))
    return top.withColumn("rank", F.row_number().over(w))


APPROX_TOP_LOCATIONS_SQL = """
SELECT key, count_estimate,
       CAST(row_number() OVER (ORDER BY count_estimate DESC, key) AS INTEGER) AS rank
FROM (SELECT decode(key) AS key, count(*) AS count_estimate FROM reading_messages
      WHERE key IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10)
"""
