"""Running (prefix) aggregates and row positions that scale past one task.

A window ``partitionBy(group).orderBy(...)`` puts a whole group into one
task, so a group holding a third of all rows would run on one core.  Here
the rows are range-partitioned on (group, order) instead: every range
partition holds a bounded slice, prefix sums are computed within each
(group, slice), and each slice then adds the totals of the slices before it
in the same group.  The slice-totals table has at most one row per
(group, slice), so it is small next to the data.

The sliced rows are stored once before they are summed: range borders come from
a sample, and both the prefix sums and the totals must see the same borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.session import checkpointed

_PART, _TIE = "_slice", "_tie"


def running_aggregates(df: DataFrame, group_cols: list[str], order_exprs: list[Column],
                       order_cols: list[str] | None = None,
                       sums: dict[str, Column] | None = None,
                       counts: dict[str, Column] | None = None,
                       partitions: int | None = None) -> DataFrame:
    """Add running sums and counts from the start of each group to each row.

    ``order_exprs`` are sort expressions (for example ``F.asc_nulls_first``);
    rows tied on them get interchangeable values.  For every name in
    ``sums`` the result has ``running_sum_<name>`` (0 while only nulls were
    seen, NaN once a NaN was seen); for every name in ``counts``,
    ``running_count_<name>`` (non-null values so far).  ``position`` is the
    row's 1-based place within its group.
    """
    sums, counts = sums or {}, counts or {}
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.asc_nulls_first(c) for c in group_cols] + list(order_exprs)
    # The tie number lets rows with equal sort keys go to different slices.
    numbered = df.withColumn(_TIE, F.monotonically_increasing_id())
    sliced = checkpointed(numbered.repartitionByRange(n, *keys, F.col(_TIE)).drop(_TIE)
                          .withColumn(_PART, F.spark_partition_id()))

    local = (Window.partitionBy(*group_cols, _PART).orderBy(*order_exprs)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local_cols = {"_pos": F.count(F.lit(1)).over(local)}
    totals = [F.count(F.lit(1)).alias("_pos")]
    for name, expr in sums.items():
        local_cols[f"_sum_{name}"] = F.coalesce(F.sum(expr).over(local), F.lit(0.0))
        totals.append(F.coalesce(F.sum(expr), F.lit(0.0)).alias(f"_sum_{name}"))
    for name, expr in counts.items():
        local_cols[f"_count_{name}"] = F.count(expr).over(local)
        totals.append(F.count(expr).alias(f"_count_{name}"))
    with_local = sliced.withColumns(local_cols)

    slice_totals = sliced.groupBy(*group_cols, _PART).agg(*totals)
    before = (Window.partitionBy(*group_cols).orderBy(_PART)
              .rowsBetween(Window.unboundedPreceding, -1))
    offset_names = [c for c in slice_totals.columns if c.startswith("_") and c != _PART]
    offsets = slice_totals.select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)],
        F.col(_PART).alias("_oslice"),
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_off{c}") for c in offset_names])

    cond = [with_local[c].eqNullSafe(offsets[f"_g{i}"]) for i, c in enumerate(group_cols)]
    cond.append(with_local[_PART] == offsets["_oslice"])
    joined = with_local.join(offsets, cond, "inner")
    out = {"position": (F.col("_pos") + F.col("_off_pos")).cast("long")}
    for name in sums:
        out[f"running_sum_{name}"] = F.col(f"_sum_{name}") + F.col(f"_off_sum_{name}")
    for name in counts:
        out[f"running_count_{name}"] = (F.col(f"_count_{name}")
                                        + F.col(f"_off_count_{name}")).cast("long")
    result = joined.withColumns(out)
    return result.select(*df.columns, *out.keys())
