"""Repeated rows and revised versions of daily measurements.

The natural key of a daily measurement is (state_code, county_code,
site_num, parameter_code, poc, sample_duration, date_local), compared as
exact text with null equal to null, which is how ``groupBy`` groups.  Picking
"the latest version" is a ``max`` over a struct whose fields are the
ordering (struct comparison is field by field, nulls lowest), so every
question here is one aggregation with partial aggregation before the
shuffle: a key repeated a million times is collapsed map-side, and no join
is needed to merge a delivery into the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.values import finite_measure, valid_day
from airshed.operators.sqltext import DAY, FV
from airshed.schemas import NATURAL_KEY

_VERSION_FIELDS = ["date_of_last_change", "first_max_value", "arithmetic_mean"]
_KEY_SQL = ", ".join(NATURAL_KEY)


#: Whole daily rows that one task compares, on average.
TASK_ROWS = 500_000


def daily_dedupe(daily: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (null equal to null).

    Equal rows are brought together before they are compared, in more parts the
    more rows there are, so a task's memory does not grow with the table or with
    the size of its files.
    """
    parts = max(daily.sparkSession.sparkContext.defaultParallelism, 1 + daily.count() // TASK_ROWS)
    return daily.repartition(parts, *daily.columns).distinct()


DAILY_DEDUPE_SQL = "SELECT DISTINCT * FROM daily_summary"


def daily_latest_version(daily: DataFrame) -> DataFrame:
    """Per natural key the row with the greatest date_of_last_change, then
    first_max_value text, then arithmetic_mean text; ``versions`` counts the
    rows carrying the key."""
    latest = daily.groupBy(*NATURAL_KEY).agg(
        F.max(F.struct(*_VERSION_FIELDS)).alias("_v"), F.count(F.lit(1)).alias("versions"))
    out = ["first_max_value", "arithmetic_mean", "date_of_last_change"]
    return latest.select(*NATURAL_KEY, *[F.col(f"_v.{c}").alias(c) for c in out], "versions")


DAILY_LATEST_VERSION_SQL = f"""
SELECT {_KEY_SQL}, first_max_value, arithmetic_mean, date_of_last_change, versions
FROM (SELECT *, count(*) OVER k AS versions,
        row_number() OVER (k ORDER BY date_of_last_change COLLATE "binary" DESC NULLS LAST,
          first_max_value COLLATE "binary" DESC NULLS LAST,
          arithmetic_mean COLLATE "binary" DESC NULLS LAST) AS r
      FROM daily_summary WINDOW k AS (PARTITION BY {_KEY_SQL}))
WHERE r = 1
"""


def _candidates(summary: DataFrame, revisions: DataFrame) -> DataFrame:
    """Both deliveries stacked, tagged with a rank: a revision (1) beats a
    summary row (0) with the same date_of_last_change."""
    cols = NATURAL_KEY + _VERSION_FIELDS
    # A table that is itself a merge result keeps the tag of each row.
    tag = (F.when(F.col("source") == "revision", 1).otherwise(0)
           if "source" in summary.columns else F.lit(0))
    return (summary.select(*cols, tag.alias("_src"))
            .unionByName(revisions.select(*cols, F.lit(1).alias("_src"))))


def _pick() -> list:
    return [F.max(F.struct("date_of_last_change", "_src", "first_max_value", "arithmetic_mean"))
            .alias("_after"),
            F.max(F.when(F.col("_src") == 0,
                         F.struct(*_VERSION_FIELDS))).alias("_before")]


def daily_upsert(summary: DataFrame, revisions: DataFrame) -> DataFrame:
    """Merge a revisions delivery into the daily rows by natural key.

    Per key the candidate with the greatest date_of_last_change wins; on
    equal dates a revision beats a summary row, then the greater
    first_max_value text, then arithmetic_mean text.  Applying the same
    revisions again changes nothing, and row order does not matter.
    """
    merged = _candidates(summary, revisions).groupBy(*NATURAL_KEY).agg(
        F.max(F.struct("date_of_last_change", "_src", "first_max_value", "arithmetic_mean"))
        .alias("_w"))
    return merged.select(
        *NATURAL_KEY, F.col("_w.first_max_value").alias("first_max_value"),
        F.col("_w.arithmetic_mean").alias("arithmetic_mean"),
        F.col("_w.date_of_last_change").alias("date_of_last_change"),
        F.when(F.col("_w._src") == 1, "revision").otherwise("summary").alias("source"))


def daily_version_history(summary: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every version of each daily measurement, with the dates from and to which it was valid.

    Rows of a key with the same date_of_last_change are one version, picked as
    in :func:`daily_upsert`; ``valid_to`` is the date of the key's next version,
    null for the latest.  ``summary`` may be an earlier history, so taking in the
    same revisions again changes nothing.
    """
    if "valid_from" in summary.columns:
        summary = summary.withColumnRenamed("valid_from", "date_of_last_change")
    versions = _candidates(summary, revisions).groupBy(*NATURAL_KEY, "date_of_last_change").agg(
        F.max(F.struct("_src", "first_max_value", "arithmetic_mean")).alias("_w"))
    order = Window.partitionBy(*NATURAL_KEY).orderBy("date_of_last_change")  # one row per date that a key was revised
    return versions.select(
        *NATURAL_KEY, F.col("date_of_last_change").alias("valid_from"),
        F.lead("date_of_last_change").over(order).alias("valid_to"), "_w.first_max_value", "_w.arithmetic_mean",
        F.when(F.col("_w._src") == 1, "revision").otherwise("summary").alias("source"))


def revision_impact(summary: DataFrame, revisions: DataFrame) -> DataFrame:
    """How applying the revisions changes the yearly mean of valid v per
    pollutant code, and how many keys changed value in each group.

    "Before" is the latest version of each key in the summary, "after" the
    merged result; both come out of the same single aggregation by key.  A
    side holds a key when its row has a finite v and a valid day; a key
    counts as changed when only one side holds it or when both do with
    different first_max_value text.
    """
    per_key = _candidates(summary, revisions).groupBy(*NATURAL_KEY).agg(*_pick())
    year = F.year(valid_day("date_local"))
    before_v = F.when(F.col("_before").isNotNull(), finite_measure("_before.first_max_value"))
    after_v = finite_measure("_after.first_max_value")
    rows = per_key.select("parameter_code", year.alias("year"), before_v.alias("vb"),
                          after_v.alias("va"),
                          F.col("_before.first_max_value").alias("tb"),
                          F.col("_after.first_max_value").alias("ta"))
    held_b, held_a = F.col("vb").isNotNull(), F.col("va").isNotNull()
    changed = (held_b != held_a) | (held_b & held_a & ~F.col("tb").eqNullSafe(F.col("ta")))
    grouped = (rows.where(F.col("year").isNotNull() & (held_b | held_a))
               .groupBy("parameter_code", "year").agg(
                   F.avg("vb").alias("mean_before"), F.avg("va").alias("mean_after"),
                   F.count(F.when(changed, 1)).alias("changed_keys")))
    return grouped


REVISION_IMPACT_SQL = f"""
WITH c AS (
  SELECT {_KEY_SQL}, date_of_last_change, first_max_value, arithmetic_mean, 0 AS src
  FROM daily_summary
  UNION ALL
  SELECT {_KEY_SQL}, date_of_last_change, first_max_value, arithmetic_mean, 1 AS src
  FROM daily_revisions),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY {_KEY_SQL} ORDER BY
      date_of_last_change COLLATE "binary" DESC NULLS LAST, src DESC,
      first_max_value COLLATE "binary" DESC NULLS LAST,
      arithmetic_mean COLLATE "binary" DESC NULLS LAST) AS ra,
    CASE WHEN src = 0 THEN row_number() OVER (PARTITION BY {_KEY_SQL}, src ORDER BY
      date_of_last_change COLLATE "binary" DESC NULLS LAST,
      first_max_value COLLATE "binary" DESC NULLS LAST,
      arithmetic_mean COLLATE "binary" DESC NULLS LAST) END AS rb
  FROM c),
k AS (
  SELECT {_KEY_SQL},
    max(first_max_value) FILTER (WHERE ra = 1) AS fa, bool_or(ra = 1) AS has_a,
    max(first_max_value) FILTER (WHERE rb = 1) AS fb, bool_or(rb = 1) AS has_b
  FROM ranked GROUP BY ALL),
t AS (
  SELECT parameter_code, CAST(year({DAY}) AS INTEGER) AS year,
    CASE WHEN has_b THEN {FV.replace('first_max_value', 'fb')} END AS vb,
    {FV.replace('first_max_value', 'fa')} AS va, fb, fa
  FROM k)
SELECT parameter_code, year, avg(vb) AS mean_before, avg(va) AS mean_after,
       count(*) FILTER (WHERE (vb IS NULL) <> (va IS NULL)
                        OR (vb IS NOT NULL AND va IS NOT NULL AND fa IS DISTINCT FROM fb))
         AS changed_keys
FROM t WHERE year IS NOT NULL AND (vb IS NOT NULL OR va IS NOT NULL)
GROUP BY parameter_code, year
"""


DAILY_UPSERT_SQL = f"""
WITH c AS (
  SELECT {_KEY_SQL}, first_max_value, arithmetic_mean, date_of_last_change, 0 AS src
  FROM daily_summary
  UNION ALL
  SELECT {_KEY_SQL}, first_max_value, arithmetic_mean, date_of_last_change, 1 AS src
  FROM daily_revisions)
SELECT {_KEY_SQL}, first_max_value, arithmetic_mean, date_of_last_change,
       CASE WHEN src = 1 THEN 'revision' ELSE 'summary' END AS source
FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY_SQL} ORDER BY
        date_of_last_change COLLATE "binary" DESC NULLS LAST, src DESC,
        first_max_value COLLATE "binary" DESC NULLS LAST,
        arithmetic_mean COLLATE "binary" DESC NULLS LAST) AS r FROM c)
WHERE r = 1
"""


DAILY_VERSION_HISTORY_SQL = f"""
WITH c AS (
  SELECT {_KEY_SQL}, first_max_value, arithmetic_mean, date_of_last_change, 'summary' AS source
  FROM daily_summary
  UNION ALL
  SELECT {_KEY_SQL}, first_max_value, arithmetic_mean, date_of_last_change, 'revision' FROM daily_revisions)
SELECT {_KEY_SQL}, date_of_last_change AS valid_from,
       lead(date_of_last_change) OVER (PARTITION BY {_KEY_SQL} ORDER BY date_of_last_change COLLATE "binary") AS valid_to,
       first_max_value, arithmetic_mean, source
FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY_SQL}, date_of_last_change ORDER BY source,
        first_max_value COLLATE "binary" DESC NULLS LAST,
        arithmetic_mean COLLATE "binary" DESC NULLS LAST) AS r FROM c)
WHERE r = 1
"""
