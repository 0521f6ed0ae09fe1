"""Site time series: one value per site, pollutant and day.

The series value of a day is the largest valid v among the site's rows for
that pollutant and day (all instruments, durations and repeats).  The
first step of every function here is that aggregation, which bounds each
series by its number of calendar days however many rows the data repeats;
the window functions that follow (lag, lead, runs) then partition by series
on those bounded frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.values import finite_measure, valid_day
from airshed.operators.sqltext import DAY, FV
from airshed.operators.summaries import kept_groups
from airshed.schemas import SITE_KEY

# Screening thresholds per pollutant name used when no map is given
# (values in the pollutant's usual reporting unit; our own choice, not a
# regulatory standard).
DEFAULT_THRESHOLDS = {
    "Benzene": 5.0,
    "Toluene": 20.0,
    "Formaldehyde": 10.0,
    "Acetaldehyde": 5.0,
    "1,3-Butadiene": 1.0,
    "Naphthalene": 150.0,
    "Chloroform": 0.5,
    "Ethylbenzene": 3.0,
}


def series_values(daily: DataFrame, pollutant: str = "parameter_code") -> DataFrame:
    """(site, ``pollutant``, day, value): the largest valid v per site,
    pollutant and valid day."""
    rows = daily.select(*SITE_KEY, pollutant, finite_measure("first_max_value").alias("v"),
                        valid_day("date_local").alias("day"))
    days = rows.groupBy(*SITE_KEY, pollutant, "day").agg(F.max("v").alias("value"))
    return days.where(kept_groups(F.col("value").isNotNull(), F.col("day")))


def _series_sql(pollutant: str = "parameter_code") -> str:
    return f"""(SELECT state_code, county_code, site_num, {pollutant}, day, max(v) AS value
  FROM (SELECT state_code, county_code, site_num, {pollutant}, {FV} AS v, {DAY} AS day
        FROM daily_summary) WHERE v IS NOT NULL AND day IS NOT NULL GROUP BY ALL)"""


SERIES_BY_CODE_SQL = _series_sql("parameter_code")
SERIES_BY_NAME_SQL = _series_sql("parameter_name")


def site_day_over_day_change(daily: DataFrame) -> DataFrame:
    """Each series day with its previous measured day and the change since."""
    s = series_values(daily)
    w = Window.partitionBy(*SITE_KEY, "parameter_code").orderBy("day")
    prev_day, prev_value = F.lag("day").over(w), F.lag("value").over(w)
    return s.select(*SITE_KEY, "parameter_code", "day", "value", prev_day.alias("prev_day"),
                    (F.col("value") - prev_value).alias("change"))


SITE_DAY_OVER_DAY_CHANGE_SQL = f"""
SELECT state_code, county_code, site_num, parameter_code, day, value,
  lag(day) OVER w AS prev_day, value - lag(value) OVER w AS change
FROM {SERIES_BY_CODE_SQL}
WINDOW w AS (PARTITION BY state_code, county_code, site_num, parameter_code ORDER BY day)
"""


def _threshold_column(thresholds: dict[str, float]):
    """A literal map lookup: pollutant name to threshold, no join needed."""
    pairs = []
    for name, value in sorted(thresholds.items()):
        pairs += [F.lit(name), F.lit(float(value))]
    return F.create_map(*pairs)[F.col("parameter_name")]


def exceedance_days(daily: DataFrame, thresholds: dict[str, float] | None = None) -> DataFrame:
    """Days measured and days strictly above the threshold per site,
    pollutant (by name) and year; pollutants without a threshold skipped."""
    thresholds = DEFAULT_THRESHOLDS if thresholds is None else thresholds
    s = (series_values(daily, "parameter_name")
         .where(F.col("parameter_name").isin(list(thresholds)))
         .withColumn("threshold", _threshold_column(thresholds)))
    return (s.groupBy(*SITE_KEY, "parameter_name", F.year("day").alias("year"))
            .agg(F.count(F.lit(1)).alias("days_measured"),
                 F.count(F.when(F.col("value") > F.col("threshold"), 1)).alias("days_over")))


def _thresholds_sql(thresholds: dict[str, float]) -> str:
    rows = ", ".join(f"('{k.replace(chr(39), chr(39) * 2)}', {float(v)!r})"
                     for k, v in sorted(thresholds.items()))
    return f"(VALUES {rows}) AS t(parameter_name, threshold)"


EXCEEDANCE_DAYS_SQL = f"""
SELECT state_code, county_code, site_num, s.parameter_name, CAST(year(day) AS INTEGER) AS year,
       count(*) AS days_measured, count(*) FILTER (WHERE value > threshold) AS days_over
FROM {SERIES_BY_NAME_SQL} s JOIN {_thresholds_sql(DEFAULT_THRESHOLDS)}
  ON s.parameter_name = t.parameter_name
GROUP BY ALL
"""


def longest_exceedance_run(daily: DataFrame,
                           thresholds: dict[str, float] | None = None) -> DataFrame:
    """Longest run of consecutive calendar days strictly above the threshold
    per site and pollutant, with its first day (earliest among equals)."""
    thresholds = DEFAULT_THRESHOLDS if thresholds is None else thresholds
    over = (series_values(daily, "parameter_name")
            .where(F.col("parameter_name").isin(list(thresholds)))
            .where(F.col("value") > _threshold_column(thresholds)))
    w = Window.partitionBy(*SITE_KEY, "parameter_name").orderBy("day")
    # Consecutive days share day minus their rank: the classic islands trick.
    islands = over.withColumn("_island", F.date_sub(F.col("day"), F.row_number().over(w)))
    runs = (islands.groupBy(*SITE_KEY, "parameter_name", "_island")
            .agg(F.count(F.lit(1)).cast("int").alias("run_days"), F.min("day").alias("run_start")))
    best = runs.groupBy(*SITE_KEY, "parameter_name").agg(
        F.min(F.struct((-F.col("run_days")).alias("neg"), F.col("run_start"))).alias("_b"))
    return best.select(*SITE_KEY, "parameter_name", (-F.col("_b.neg")).alias("run_days"),
                       F.col("_b.run_start").alias("run_start"))


LONGEST_EXCEEDANCE_RUN_SQL = f"""
WITH o AS (
  SELECT s.* FROM {SERIES_BY_NAME_SQL} s JOIN {_thresholds_sql(DEFAULT_THRESHOLDS)}
    ON s.parameter_name = t.parameter_name WHERE value > threshold),
i AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY state_code, county_code, site_num,
        parameter_name ORDER BY day) AS INTEGER) AS isl FROM o),
r AS (SELECT state_code, county_code, site_num, parameter_name, isl,
        CAST(count(*) AS INTEGER) AS run_days, min(day) AS run_start FROM i GROUP BY ALL)
SELECT state_code, county_code, site_num, parameter_name,
       arg_min(run_days, (-run_days, run_start)) AS run_days,
       arg_min(run_start, (-run_days, run_start)) AS run_start
FROM r GROUP BY state_code, county_code, site_num, parameter_name
"""


def site_coverage(daily: DataFrame) -> DataFrame:
    """Share of the year's days with a valid value per site, pollutant code and year."""
    s = series_values(daily)
    year = F.year("day")
    counted = s.groupBy(*SITE_KEY, "parameter_code", year.alias("year")).agg(
        F.count(F.lit(1)).alias("days_with_value"))
    days_in_year = F.datediff(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)),
                              F.make_date(F.col("year"), F.lit(1), F.lit(1)))
    return counted.select(*SITE_KEY, "parameter_code", "year", "days_with_value",
                          days_in_year.alias("days_in_year"),
                          (F.col("days_with_value") / days_in_year).alias("coverage"))


SITE_COVERAGE_SQL = f"""
SELECT *, days_with_value / days_in_year AS coverage FROM (
  SELECT state_code, county_code, site_num, parameter_code, CAST(year(day) AS INTEGER) AS year,
    count(*) AS days_with_value,
    CAST(CASE WHEN (year(day) % 4 = 0 AND year(day) % 100 <> 0) OR year(day) % 400 = 0
         THEN 366 ELSE 365 END AS INTEGER) AS days_in_year
  FROM {SERIES_BY_CODE_SQL} GROUP BY ALL)
"""


def missing_day_gaps(daily: DataFrame, min_gap: int = 30) -> DataFrame:
    """Stretches of at least ``min_gap`` days without a valid value between
    two measured days of a series."""
    s = series_values(daily)
    w = Window.partitionBy(*SITE_KEY, "parameter_code").orderBy("day")
    nxt = s.withColumn("_next", F.lead("day").over(w))
    gap = F.datediff("_next", "day") - 1
    return nxt.where(gap >= min_gap).select(
        *SITE_KEY, "parameter_code", F.date_add("day", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"), gap.cast("int").alias("gap_days"))


MISSING_DAY_GAPS_SQL = f"""
SELECT state_code, county_code, site_num, parameter_code,
       CAST(day + 1 AS DATE) AS gap_start, CAST(nxt - 1 AS DATE) AS gap_end,
       CAST(nxt - day - 1 AS INTEGER) AS gap_days
FROM (SELECT *, lead(day) OVER (PARTITION BY state_code, county_code, site_num, parameter_code
                                ORDER BY day) AS nxt FROM {SERIES_BY_CODE_SQL})
WHERE nxt - day - 1 >= 30
"""


def daily_peak_site(daily: DataFrame) -> DataFrame:
    """Per pollutant name and day: the site with the largest series value
    (ties to the smallest site) and how many sites had a value."""
    s = series_values(daily, "parameter_name")
    best = s.groupBy("parameter_name", "day").agg(
        F.min(F.struct((-F.col("value")).alias("neg"), *SITE_KEY)).alias("_b"),
        F.count(F.lit(1)).alias("sites"))
    return best.select("parameter_name", "day", *[F.col(f"_b.{c}").alias(c) for c in SITE_KEY],
                       (-F.col("_b.neg")).alias("value"), "sites")


DAILY_PEAK_SITE_SQL = f"""
SELECT parameter_name, day,
  arg_min(state_code, (-value, state_code, county_code, site_num)) AS state_code,
  arg_min(county_code, (-value, state_code, county_code, site_num)) AS county_code,
  arg_min(site_num, (-value, state_code, county_code, site_num)) AS site_num,
  max(value) AS value, count(*) AS sites
FROM {SERIES_BY_NAME_SQL} GROUP BY parameter_name, day
"""


def site_anomaly_flags(daily: DataFrame, k: float = 10.0) -> DataFrame:
    """Series days whose value lies more than k median absolute deviations
    from the series median (interpolated medians; series with MAD 0 flag
    nothing)."""
    s = series_values(daily)
    w = Window.partitionBy(*SITE_KEY, "parameter_code")
    with_median = s.withColumn("median", F.percentile("value", 0.5).over(w))
    dev = F.abs(F.col("value") - F.col("median"))
    with_mad = with_median.withColumn("mad", F.percentile(dev, 0.5).over(w))
    flagged = with_mad.where((F.col("mad") > 0) & (dev > k * F.col("mad")))
    return flagged.select(*SITE_KEY, "parameter_code", "day", "value", "median", "mad",
                          (dev / F.col("mad")).alias("score"))


SITE_ANOMALY_FLAGS_SQL = f"""
WITH s AS {SERIES_BY_CODE_SQL},
m AS (SELECT *, quantile_cont(value, 0.5) OVER w AS median FROM s
      WINDOW w AS (PARTITION BY state_code, county_code, site_num, parameter_code)),
d AS (SELECT *, quantile_cont(abs(value - median), 0.5) OVER w AS mad FROM m
      WINDOW w AS (PARTITION BY state_code, county_code, site_num, parameter_code))
SELECT state_code, county_code, site_num, parameter_code, day, value, median, mad,
       abs(value - median) / mad AS score
FROM d WHERE mad > 0 AND abs(value - median) > 10 * mad
"""


def gap_interpolation(daily: DataFrame, max_gap: int = 3) -> DataFrame:
    """Straight-line values for the missing days of gaps of 1..max_gap days
    between two measured days of a series."""
    s = series_values(daily)
    w = Window.partitionBy(*SITE_KEY, "parameter_code").orderBy("day")
    nxt = s.select(*SITE_KEY, "parameter_code", F.col("day").alias("d1"),
                   F.col("value").alias("v1"), F.lead("day").over(w).alias("d2"),
                   F.lead("value").over(w).alias("v2"))
    span = F.datediff("d2", "d1")
    gaps = nxt.where((span - 1 >= 1) & (span - 1 <= max_gap))
    days = gaps.withColumn("day", F.explode(F.sequence(F.date_add("d1", 1), F.date_sub("d2", 1))))
    value = F.col("v1") + (F.col("v2") - F.col("v1")) * F.datediff("day", "d1") / span
    return days.select(*SITE_KEY, "parameter_code", "day", value.alias("value"))


GAP_INTERPOLATION_SQL = f"""
WITH n AS (SELECT state_code, county_code, site_num, parameter_code, day AS d1, value AS v1,
  lead(day) OVER w AS d2, lead(value) OVER w AS v2 FROM {SERIES_BY_CODE_SQL}
  WINDOW w AS (PARTITION BY state_code, county_code, site_num, parameter_code ORDER BY day))
SELECT state_code, county_code, site_num, parameter_code, CAST(g.d AS DATE) AS day,
       v1 + (v2 - v1) * (CAST(g.d AS DATE) - d1) / (d2 - d1) AS value
FROM n, LATERAL (SELECT unnest(generate_series(d1 + 1, d2 - 1, INTERVAL 1 DAY)) AS d) g
WHERE d2 - d1 - 1 BETWEEN 1 AND 3
"""


def pollutant_pair_correlation(daily: DataFrame, a: str = "Benzene",
                               b: str = "Toluene") -> DataFrame:
    """Pearson correlation per site of pollutant a's and b's series values on
    the same days; null with fewer than two pairs or zero variance."""
    s = series_values(daily.where(F.col("parameter_name").isin(a, b)), "parameter_name")
    paired = (s.groupBy(*SITE_KEY, "day")
              .agg(F.max(F.when(F.col("parameter_name") == a, F.col("value"))).alias("x"),
                   F.max(F.when(F.col("parameter_name") == b, F.col("value"))).alias("y"))
              .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    stats = paired.groupBy(*SITE_KEY).agg(
        F.count(F.lit(1)).alias("pairs"), F.covar_pop("x", "y").alias("_c"),
        F.stddev_pop("x").alias("_sx"), F.stddev_pop("y").alias("_sy"))
    # F.corr would fail on a site with zero variance: it divides by it.
    ok = (F.col("pairs") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return stats.select(*SITE_KEY, "pairs", F.when(ok, F.col("_c") / F.col("_sx") / F.col("_sy")).alias("pearson"))


POLLUTANT_PAIR_CORRELATION_SQL = f"""
WITH s AS {SERIES_BY_NAME_SQL},
p AS (SELECT state_code, county_code, site_num, day,
        max(value) FILTER (WHERE parameter_name = 'Benzene') AS x,
        max(value) FILTER (WHERE parameter_name = 'Toluene') AS y
      FROM s GROUP BY ALL)
SELECT state_code, county_code, site_num, count(*) AS pairs,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson
FROM p WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
"""
