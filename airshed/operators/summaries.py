"""Grouped summaries of the daily rows: monthly and yearly means, rollups,
pivots, percentiles, trends, histograms and data-quality findings.

``v`` is the finite measure (:func:`finite_measure`) and ``day`` a valid
YYYY-MM-DD ``date_local`` (:func:`valid_day`).  Every aggregation here is a
single ``groupBy`` that Spark plans as partial aggregation before the
shuffle, so a hot city or pollutant is collapsed map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.values import finite_measure, strip_blanks, valid_day
from airshed.operators.sqltext import DAY, FV, finite_sql

# Largest number of pollutant columns a pivot will lay out.
MAX_PIVOT_COLUMNS = 1000


def typed_values(daily: DataFrame, *columns: str) -> DataFrame:
    """``columns`` plus ``v`` and ``day``."""
    return daily.select(*columns, finite_measure("first_max_value").alias("v"),
                        valid_day("date_local").alias("day"))


def kept_groups(condition, value):
    """A filter on aggregated rows that Spark cannot push below the
    aggregation: ``value`` must be non-null where ``condition`` holds.

    Rows without a valid value or day are aggregated into groups of their
    own and dropped afterwards, instead of being filtered row by row; a
    row-level filter would be pushed into the scan and parse every text a
    second time.
    """
    return F.when(condition, value).isNotNull()


def monthly_city_average(daily: DataFrame) -> DataFrame:
    """Mean of valid v per city, pollutant, year and month of a valid day."""
    rows = typed_values(daily, "city_name", "parameter_name")
    agg = (rows.groupBy("city_name", "parameter_name",
                        F.year("day").alias("year"), F.month("day").alias("month"))
           .agg(F.avg("v").alias("average_value"), F.count("v").alias("value_count")))
    return agg.where(kept_groups(F.col("value_count") > 0, F.col("year")))


MONTHLY_CITY_AVERAGE_SQL = f"""
SELECT city_name, parameter_name, CAST(year(day) AS INTEGER) AS year,
       CAST(month(day) AS INTEGER) AS month, avg(v) AS average_value, count(v) AS value_count
FROM (SELECT city_name, parameter_name, {FV} AS v, {DAY} AS day FROM daily_summary)
WHERE v IS NOT NULL AND day IS NOT NULL GROUP BY ALL
"""


def state_county_rollup(daily: DataFrame) -> DataFrame:
    """Row counts and mean v by state, county and city, with subtotals.

    ``level`` is 3 for (state, county, city), 2 for (state, county), 1 for
    state and 0 for the grand total.
    """
    rows = typed_values(daily, "state_name", "county_name", "city_name")
    rolled = (rows.rollup("state_name", "county_name", "city_name")
              .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("row_count"),
                   F.avg("v").alias("mean_value")))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0))
    return rolled.select("state_name", "county_name", "city_name", level.alias("level"),
                         "row_count", "mean_value")


STATE_COUNTY_ROLLUP_SQL = f"""
SELECT state_name, county_name, city_name,
       CAST(CASE grouping(state_name, county_name, city_name)
            WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS level,
       count(*) AS row_count, avg(v) AS mean_value
FROM (SELECT state_name, county_name, city_name, {FV} AS v FROM daily_summary)
GROUP BY ROLLUP (state_name, county_name, city_name)
"""


def city_pollutant_pivot(daily: DataFrame) -> DataFrame:
    """Mean valid v per city, one row per city and one column per pollutant.

    The pollutant names become columns, so they are fetched first; their
    number is checked against ``MAX_PIVOT_COLUMNS`` before the pivot.
    """
    rows = typed_values(daily, "city_name", "parameter_name").where(
        F.col("parameter_name").isNotNull())
    names = [r[0] for r in rows.select("parameter_name").distinct()
             .limit(MAX_PIVOT_COLUMNS + 1).collect()]
    if len(names) > MAX_PIVOT_COLUMNS:
        raise ValueError(f"more than {MAX_PIVOT_COLUMNS} pollutants to pivot")
    return rows.groupBy("city_name").pivot("parameter_name", sorted(names)).agg(F.avg("v"))


def distinct_sites_per_county(daily: DataFrame) -> DataFrame:
    """Distinct sites and pollutant codes, and rows, per state and county."""
    return (daily.groupBy("state_name", "county_name")
            .agg(F.count_distinct("state_code", "county_code", "site_num").alias("sites"),
                 F.count_distinct("parameter_code").alias("pollutants"),
                 F.count(F.lit(1)).alias("rows")))


DISTINCT_SITES_PER_COUNTY_SQL = """
SELECT state_name, county_name,
       count(DISTINCT (state_code, county_code, site_num)) AS sites,
       count(DISTINCT parameter_code) AS pollutants, count(*) AS rows
FROM daily_summary GROUP BY state_name, county_name
"""


def pollutant_percentiles(daily: DataFrame) -> DataFrame:
    """Exact median and 98th percentile of valid v per pollutant and year,
    interpolated linearly at position q*(n-1).

    Values are first counted per distinct value, so the percentile buffer
    of a group holds its distinct values with their frequencies, not every
    row.
    """
    rows = typed_values(daily, "parameter_name")
    counted = (rows.groupBy("parameter_name", F.year("day").alias("year"), "v")
               .agg(F.count(F.lit(1)).alias("freq")))
    counted = counted.where(kept_groups(F.col("freq") > 0, F.col("v") + F.col("year")))
    stats = counted.groupBy("parameter_name", "year").agg(
        F.sum("freq").alias("value_count"),
        F.percentile(F.col("v"), F.array(F.lit(0.5), F.lit(0.98)), F.col("freq")).alias("_q"))
    return stats.select("parameter_name", "year", "value_count",
                        F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p98"))


POLLUTANT_PERCENTILES_SQL = f"""
SELECT parameter_name, CAST(year(day) AS INTEGER) AS year, count(*) AS value_count,
       quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.98) AS p98
FROM (SELECT parameter_name, {FV} AS v, {DAY} AS day FROM daily_summary)
WHERE v IS NOT NULL AND day IS NOT NULL GROUP BY ALL
"""


def _yearly_means(daily: DataFrame) -> DataFrame:
    rows = typed_values(daily, "city_name", "parameter_name")
    means = (rows.groupBy("city_name", "parameter_name", F.year("day").alias("year"))
             .agg(F.avg("v").alias("mean_value"), F.count("v").alias("_n")))
    return means.where(kept_groups(F.col("_n") > 0, F.col("year"))).drop("_n")


def yearly_trend(daily: DataFrame) -> DataFrame:
    """Least-squares line through the yearly means of each city and pollutant."""
    fit = (_yearly_means(daily).groupBy("city_name", "parameter_name")
           .agg(F.count(F.lit(1)).alias("years"),
                F.regr_slope("mean_value", F.col("year").cast("double")).alias("slope"),
                F.regr_intercept("mean_value", F.col("year").cast("double")).alias("intercept")))
    enough = F.col("years") >= 2
    return fit.select("city_name", "parameter_name", "years",
                      F.when(enough, F.col("slope")).alias("slope"),
                      F.when(enough, F.col("intercept")).alias("intercept"))


YEARLY_TREND_SQL = f"""
SELECT city_name, parameter_name, count(*) AS years,
       CASE WHEN count(*) >= 2 THEN regr_slope(m, CAST(y AS DOUBLE)) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(m, CAST(y AS DOUBLE)) END AS intercept
FROM (SELECT city_name, parameter_name, year(day) AS y, avg(v) AS m
      FROM (SELECT city_name, parameter_name, {FV} AS v, {DAY} AS day FROM daily_summary)
      WHERE v IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
GROUP BY city_name, parameter_name
"""


def city_year_over_year(daily: DataFrame) -> DataFrame:
    """Yearly mean per city and pollutant with the previous year's mean and
    the change in percent (null without a previous year or when it is 0)."""
    means = _yearly_means(daily)
    w = Window.partitionBy("city_name", "parameter_name").orderBy("year")
    prev_year, prev_mean = F.lag("year").over(w), F.lag("mean_value").over(w)
    with_prev = means.withColumn(
        "prev_mean", F.when(prev_year == F.col("year") - 1, prev_mean))
    change = F.when(F.col("prev_mean").isNotNull() & (F.col("prev_mean") != 0),
                    100 * (F.col("mean_value") - F.col("prev_mean")) / F.col("prev_mean"))
    return with_prev.select("city_name", "parameter_name", "year", "mean_value", "prev_mean",
                            change.alias("change_pct"))


CITY_YEAR_OVER_YEAR_SQL = f"""
WITH m AS (
  SELECT city_name, parameter_name, CAST(year(day) AS INTEGER) AS year, avg(v) AS mean_value
  FROM (SELECT city_name, parameter_name, {FV} AS v, {DAY} AS day FROM daily_summary)
  WHERE v IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
SELECT a.city_name, a.parameter_name, a.year, a.mean_value, b.mean_value AS prev_mean,
       CASE WHEN b.mean_value <> 0 THEN 100 * (a.mean_value - b.mean_value) / b.mean_value END
         AS change_pct
FROM m a LEFT JOIN m b ON a.city_name IS NOT DISTINCT FROM b.city_name
  AND a.parameter_name IS NOT DISTINCT FROM b.parameter_name AND b.year = a.year - 1
"""


def county_top_cities(daily: DataFrame, k: int = 3) -> DataFrame:
    """The k cities with the largest total valid v within each county."""
    totals = (typed_values(daily, "county_name", "city_name")
              .groupBy("county_name", "city_name").agg(F.sum("v").alias("total"))
              .where(F.col("total").isNotNull()))
    w = Window.partitionBy("county_name").orderBy(F.desc("total"), F.asc_nulls_last("city_name"))
    ranked = totals.withColumn("city_rank", F.row_number().over(w))
    return ranked.where(F.col("city_rank") <= k)


COUNTY_TOP_CITIES_SQL = f"""
SELECT * FROM (
  SELECT county_name, city_name, total,
         CAST(row_number() OVER (PARTITION BY county_name
              ORDER BY total DESC, city_name ASC NULLS LAST) AS INTEGER) AS city_rank
  FROM (SELECT county_name, city_name, sum({FV}) AS total FROM daily_summary
        GROUP BY county_name, city_name) WHERE total IS NOT NULL)
WHERE city_rank <= 3
"""


def value_histogram(daily: DataFrame) -> DataFrame:
    """Rows per pollutant and power-of-ten bin floor(log10(v)); v <= 0 has bin null."""
    rows = typed_values(daily, "parameter_name")
    b = F.when(F.col("v") > 0, F.floor(F.log10("v")).cast("int"))
    counted = rows.groupBy("parameter_name", b.alias("bin")).agg(
        F.count("v").alias("value_count"))
    return counted.where(F.col("value_count") > 0)


VALUE_HISTOGRAM_SQL = f"""
SELECT parameter_name, CASE WHEN v > 0 THEN CAST(floor(log10(v)) AS INTEGER) END AS bin,
       count(*) AS value_count
FROM (SELECT parameter_name, {FV} AS v FROM daily_summary) WHERE v IS NOT NULL GROUP BY ALL
"""


def site_parameter_summary(daily: DataFrame) -> DataFrame:
    """Per site and pollutant code: rows, valid values, range, mean and first
    and last valid day."""
    rows = typed_values(daily, "state_code", "county_code", "site_num", "parameter_code")
    return rows.groupBy("state_code", "county_code", "site_num", "parameter_code").agg(
        F.count(F.lit(1)).alias("rows"), F.count("v").alias("valid_values"),
        F.min("v").alias("min_value"), F.max("v").alias("max_value"),
        F.avg("v").alias("mean_value"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"))


SITE_PARAMETER_SUMMARY_SQL = f"""
SELECT state_code, county_code, site_num, parameter_code, count(*) AS rows,
       count(v) AS valid_values, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value,
       min(day) AS first_day, max(day) AS last_day
FROM (SELECT *, {FV} AS v, {DAY} AS day FROM daily_summary) GROUP BY ALL
"""


def unit_conflicts(daily: DataFrame) -> DataFrame:
    """Pollutants reported in two or more units, with the rows that carry a
    unit other than the most common one (ties toward the smallest unit)."""
    per_unit = (daily.where(F.col("units_of_measure").isNotNull())
                .groupBy("parameter_name", "units_of_measure")
                .agg(F.count(F.lit(1)).alias("n")))
    per_name = per_unit.groupBy("parameter_name").agg(
        F.count(F.lit(1)).alias("unit_count"),
        F.array_sort(F.collect_list("units_of_measure")).alias("units"),
        F.sum("n").alias("_rows"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("units_of_measure"))).alias("_top"))
    return per_name.where(F.col("unit_count") >= 2).select(
        "parameter_name", "unit_count", "units",
        (F.col("_rows") + F.col("_top.neg")).alias("row_count"))


UNIT_CONFLICTS_SQL = """
WITH u AS (SELECT parameter_name, units_of_measure AS unit, count(*) AS n FROM daily_summary
           WHERE units_of_measure IS NOT NULL GROUP BY ALL)
SELECT parameter_name, count(*) AS unit_count,
       list_sort(list(unit COLLATE "binary")) AS units,
       sum(n) - arg_min(n, (-n, unit COLLATE "binary")) AS row_count
FROM u GROUP BY parameter_name HAVING count(*) >= 2
"""


def place_name_variants(daily: DataFrame) -> DataFrame:
    """City names written several ways that differ only in letter case or
    surrounding blanks."""
    rows = daily.where(F.col("city_name").isNotNull()).select(
        "city_name", F.lower(strip_blanks("city_name")).alias("norm_name"))
    spellings = rows.groupBy("norm_name", "city_name").agg(F.count(F.lit(1)).alias("n"))
    grouped = spellings.groupBy("norm_name").agg(
        F.count(F.lit(1)).alias("variant_count"),
        F.array_sort(F.collect_list("city_name")).alias("variants"),
        F.sum("n").alias("row_count"))
    return grouped.where(F.col("variant_count") >= 2)


PLACE_NAME_VARIANTS_SQL = r"""
SELECT norm_name, count(*) AS variant_count, list_sort(list(city_name)) AS variants,
       sum(n) AS row_count
FROM (SELECT lower(regexp_replace(city_name, '^[ \t]+|[ \t]+$', '', 'g')) AS norm_name,
             city_name, count(*) AS n
      FROM daily_summary WHERE city_name IS NOT NULL GROUP BY ALL)
GROUP BY norm_name HAVING count(*) >= 2
"""


def coordinate_variants(daily: DataFrame) -> DataFrame:
    """Sites whose coordinates are written as more than one text pair, with
    the spread of the numeric values."""
    pairs = (daily.groupBy("state_code", "county_code", "site_num", "latitude", "longitude")
             .agg(F.count(F.lit(1)).alias("n")))
    lat, lon = finite_measure("latitude"), finite_measure("longitude")
    per_site = pairs.groupBy("state_code", "county_code", "site_num").agg(
        F.count(F.lit(1)).alias("text_pairs"),
        (F.max(lat) - F.min(lat)).alias("lat_spread"),
        (F.max(lon) - F.min(lon)).alias("lon_spread"))
    return per_site.where(F.col("text_pairs") >= 2)


COORDINATE_VARIANTS_SQL = f"""
SELECT state_code, county_code, site_num, count(DISTINCT (latitude, longitude)) AS text_pairs,
       max(la) - min(la) AS lat_spread, max(lo) - min(lo) AS lon_spread
FROM (SELECT *, {finite_sql('latitude')} AS la, {finite_sql('longitude')} AS lo
      FROM daily_summary)
GROUP BY state_code, county_code, site_num HAVING count(DISTINCT (latitude, longitude)) >= 2
"""


def unit_normalized_totals(daily: DataFrame, conversions: DataFrame) -> DataFrame:
    """Total of valid v per city and pollutant in the pollutant's main unit, the one on most of its rows.

    Rows in another unit are converted by the newest usable factor of
    ``conversions`` to the main unit; rows without a unit or a factor are
    counted and left out.  Values are summed per unit first, so the join and
    the conversion work on a few rows per city.
    """
    units = daily.select("city_name", "parameter_name", "units_of_measure", finite_measure("first_max_value").alias("v")) \
        .groupBy("city_name", "parameter_name", "units_of_measure").agg(
            F.count("*").alias("rows"), F.count("v").alias("values"), F.sum("v").alias("total"))
    per_unit = units.groupBy("parameter_name", "units_of_measure").agg(F.sum("rows").alias("rows"))
    most = F.min(F.when(F.col("units_of_measure").isNotNull(), F.struct(-F.col("rows"), "units_of_measure")))
    main = per_unit.groupBy("parameter_name").agg(most.getField("units_of_measure").alias("unit"))
    usable = conversions.where("factor > 0 AND factor < double('Infinity') AND NOT isnan(factor)")
    factors = usable.groupBy("parameter_name", "from_unit", "to_unit").agg(
        F.max(F.struct("conversion_id", "factor")).getField("factor").alias("factor"))
    held = units.where("values > 0").alias("u").join(main.alias("m"), F.expr("u.parameter_name <=> m.parameter_name"))
    held = held.join(factors.alias("f"), F.expr(
        "u.parameter_name = f.parameter_name AND units_of_measure = from_unit AND unit = to_unit"), "left")
    factor = F.when(F.col("units_of_measure") == F.col("unit"), 1.0).otherwise(F.col("factor"))
    counted = held.select("city_name", "u.parameter_name", "unit", "values", (F.col("total") * factor).alias("total"),
                          factor.isNull().alias("left_out"),
                          (F.col("units_of_measure") != F.col("unit")).alias("other"))
    return counted.groupBy("city_name", "parameter_name", "unit").agg(
        F.sum("total").alias("total_concentration"),
        F.sum(F.when(~F.col("left_out") & F.col("other"), F.col("values")).otherwise(0)).alias("converted_rows"),
        F.sum(F.when(F.col("left_out"), F.col("values")).otherwise(0)).alias("unconverted_rows"))


UNIT_NORMALIZED_TOTALS_SQL = f"""
WITH d AS (SELECT city_name, parameter_name, units_of_measure AS u, {FV} AS v FROM daily_summary),
m AS (SELECT parameter_name, u AS unit FROM (
        SELECT parameter_name, u, row_number() OVER (PARTITION BY parameter_name
               ORDER BY count(*) DESC, u COLLATE "binary") AS r
        FROM d WHERE u IS NOT NULL GROUP BY parameter_name, u) WHERE r = 1),
f AS (SELECT parameter_name, from_unit, to_unit, arg_max(factor, conversion_id) AS factor
      FROM unit_conversions WHERE isfinite(factor) AND factor > 0 GROUP BY ALL),
x AS (SELECT d.*, unit, CASE WHEN u = unit THEN 1 ELSE factor END AS k
      FROM d LEFT JOIN m USING (parameter_name)
      LEFT JOIN f ON f.parameter_name = d.parameter_name AND from_unit = u AND to_unit = unit WHERE v IS NOT NULL)
SELECT city_name, parameter_name, unit, sum(v * k) AS total_concentration,
       count(*) FILTER (WHERE k IS NOT NULL AND u <> unit) AS converted_rows,
       count(*) FILTER (WHERE k IS NULL) AS unconverted_rows
FROM x GROUP BY city_name, parameter_name, unit
"""
