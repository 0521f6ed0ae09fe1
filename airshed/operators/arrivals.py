"""Deliveries of daily rows: a check before they are merged, and what they change in the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.values import measure
from airshed.operators.sqltext import V
from airshed.schemas import DAILY_COLUMNS, NATURAL_KEY

#: The drift that a delivery may show in a column before it is held back.
DRIFT_LIMITS = {"state_code": 0.1, "parameter_name": 0.1, "sample_duration": 0.1, "units_of_measure": 0.1}

#: What decides between rows of one natural key, greatest first; a revision (1) beats a summary row (0).
_RECENCY = ["date_of_last_change", "_revised", "first_max_value", "arithmetic_mean"]


# -- before the merge ------------------------------------------------------------
def delivery_check(held: DataFrame, delivery: DataFrame, limits: dict[str, float] | None = None) -> DataFrame:
    """How each column of a delivery differs from the rows already held.

    ``nulls_held`` and ``nulls_new`` are shares of null values, ``new_values``
    counts distinct texts that the held column lacks.  ``drift`` is half the sum
    of the differences between the shares of each text (null among them): 0 for
    equal mixtures, 1 for disjoint ones.  ``exceeded`` is null for a column
    without a limit.  Shares of an empty table are 0; a column that the held rows
    lack counts as null there.

    Rows become (column, text) pairs that are counted before the shuffle, so each
    table is read once for all columns.
    """
    limits = DRIFT_LIMITS if limits is None else limits
    names = delivery.columns
    counts = [held.count(), delivery.count()]

    def pairs(rows: DataFrame, new: int) -> DataFrame:
        present = {name.lower() for name in rows.columns}
        texts = [F.struct(F.lit(name).alias("column_name"),
                          (F.col(f"`{name}`") if name.lower() in present else F.lit(None)).cast("string").alias("text"))
                 for name in names]
        return rows.select(F.inline(F.array(*texts))).withColumn("new", F.lit(new))

    each = pairs(held, 0).unionByName(pairs(delivery, 1)).groupBy("column_name", "text").agg(
        F.count(F.when(F.col("new") == 0, 1)).alias("held"), F.count(F.when(F.col("new") == 1, 1)).alias("given"))
    share, share_new = (F.col(side) / F.lit(float(max(count, 1))) for side, count in zip(("held", "given"), counts))
    no_text = F.col("text").isNull()
    found = each.groupBy("column_name").agg(
        F.sum(F.when(no_text, share)).alias("nulls_held"), F.sum(F.when(no_text, share_new)).alias("nulls_new"),
        F.count(F.when(~no_text & (F.col("held") == 0), 1)).alias("new_values"),
        (F.sum(F.abs(share - share_new)) / 2).alias("drift"))
    listed = delivery.sparkSession.range(1).select(F.explode(F.lit(names)).alias("column_name"))
    limit = F.create_map(*(F.lit(part) for pair in limits.items() for part in pair))[F.col("column_name")] \
        if limits else F.lit(None).cast("double")
    return listed.join(found, "column_name", "left").fillna(0).withColumn("exceeded", F.col("drift") > limit)


def _column_check_sql(name: str) -> str:
    def shares(table: str) -> str:
        return f"(SELECT {name} AS t, count(*) / (SELECT count(*) FROM {table}) AS share FROM {table} GROUP BY 1)"

    drift = (f"(SELECT coalesce(sum(abs(coalesce(h.share, 0) - coalesce(n.share, 0))) / 2, 0) FROM "
             f"{shares('daily_summary')} h FULL JOIN {shares('daily_revisions')} n ON h.t IS NOT DISTINCT FROM n.t)")
    return f"""SELECT '{name}' AS column_name,
  (SELECT coalesce(avg(CAST({name} IS NULL AS INTEGER)), 0) FROM daily_summary) AS nulls_held,
  (SELECT coalesce(avg(CAST({name} IS NULL AS INTEGER)), 0) FROM daily_revisions) AS nulls_new,
  (SELECT count(*) FROM (SELECT {name} FROM daily_revisions WHERE {name} IS NOT NULL
                         EXCEPT SELECT {name} FROM daily_summary)) AS new_values,
  {drift} AS drift, {f"{drift} > {DRIFT_LIMITS[name]}" if name in DRIFT_LIMITS else "NULL"} AS exceeded"""


# DuckDB: each column by itself.
DELIVERY_CHECK_SQL = "\nUNION ALL\n".join(_column_check_sql(name) for name in DAILY_COLUMNS)


# -- the merge and what it changes -------------------------------------------------
def current_rows(held: DataFrame, revisions: DataFrame | None = None) -> DataFrame:
    """One whole daily row per natural key: the latest of ``held`` and ``revisions``.

    The greatest date_of_last_change wins, then a revision over a held row, then
    the greater first_max_value and arithmetic_mean text; rows that still tie are
    decided by the smallest text in the first column that differs.  ``source``
    says where the row came from, so the result can be ``held`` the next time and
    the same revisions then change nothing.
    """
    revised = F.when(F.col("source") == "revision", 1).otherwise(0) if "source" in held.columns else F.lit(0)
    rows = held.select(*DAILY_COLUMNS, revised.alias("_revised"))
    if revisions is not None:
        rows = rows.unionByName(revisions.select(*DAILY_COLUMNS, F.lit(1).alias("_revised")))
    others = [name for name in DAILY_COLUMNS if name not in NATURAL_KEY + _RECENCY]
    # The rows of a key meet in one shuffle and one sort, in which mostly hashes are compared.
    order = [F.desc_nulls_last(name) for name in _RECENCY] + [F.asc_nulls_first(name) for name in others]
    place = F.row_number().over(Window.partitionBy("_key", *NATURAL_KEY).orderBy(*order))
    latest = (rows.withColumn("_key", F.xxhash64(*NATURAL_KEY)).repartition("_key")
              .withColumn("_place", place).where("_place = 1"))
    return latest.select(*DAILY_COLUMNS, F.when(F.col("_revised") == 1, "revision").otherwise("summary").alias("source"))


def total_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Total and number of rows per city and pollutant in two states of the daily rows."""
    def side(rows: DataFrame, late: bool) -> DataFrame:
        return rows.select("city_name", "parameter_name", measure("first_max_value").alias("v"), F.lit(late).alias("late"))

    late = F.col("late")
    return side(before, False).unionByName(side(after, True)).groupBy("city_name", "parameter_name").agg(
        F.sum(F.when(~late, F.col("v"))).alias("total_before"), F.sum(F.when(late, F.col("v"))).alias("total_after"),
        F.count(F.when(~late, 1)).alias("rows_before"), F.count(F.when(late, 1)).alias("rows_after"))


def _current_sql(where: str) -> str:
    order = ", ".join(["date_of_last_change DESC NULLS LAST", "revised DESC", "first_max_value DESC NULLS LAST",
                       "arithmetic_mean DESC NULLS LAST", *(f"{name} NULLS FIRST" for name in DAILY_COLUMNS)])
    return f"""(SELECT city_name, parameter_name, sum({V}) AS total, count(*) AS rows FROM (
    SELECT *, row_number() OVER (PARTITION BY {', '.join(NATURAL_KEY)} ORDER BY {order}) AS r FROM c WHERE {where})
  WHERE r = 1 GROUP BY ALL)"""


REVISED_REPORTS_SQL = f"""
WITH c AS (SELECT *, 0 AS revised FROM daily_summary UNION ALL BY NAME SELECT *, 1 AS revised FROM daily_revisions)
SELECT coalesce(b.city_name, a.city_name) AS city_name, coalesce(b.parameter_name, a.parameter_name) AS parameter_name,
  b.total AS total_before, a.total AS total_after, coalesce(b.rows, 0) AS rows_before, coalesce(a.rows, 0) AS rows_after
FROM {_current_sql('revised = 0')} b FULL JOIN {_current_sql('true')} a
  ON a.city_name IS NOT DISTINCT FROM b.city_name AND a.parameter_name IS NOT DISTINCT FROM b.parameter_name
"""
