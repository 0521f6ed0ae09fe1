import math

import pandas as pd
from conftest import duck
from compare import assert_same_rows
from pyspark.sql import functions as F

from airshed.functions.messages import decode_readings
from airshed.operators import approx, exports
from airshed.operators.running import running_aggregates
from airshed.session import fresh_folder
from airshed.sources.tables import read_messages, read_table


def test_export_summary_and_order_match_sql(spark, data_dir):
    for name in ("sf0.01", "odd"):
        folder = f"{data_dir}/{name}"
        export = read_table(spark, folder, "sensor_export")
        con = duck(folder)
        assert_same_rows(exports.export_location_summary(export),
                         con.execute(exports.EXPORT_LOCATION_SUMMARY_SQL).fetchall())
        assert_same_rows(exports.publish_order(export),
                         con.execute(exports.PUBLISH_ORDER_SQL).fetchall())


def test_published_messages_decode_back(spark, data_dir):
    export = read_table(spark, f"{data_dir}/odd", "sensor_export")
    records = exports.publish_messages(export).cache()
    assert records.count() == export.count()
    decoded = decode_readings(records)
    assert decoded.where("corrupt").count() == \
        exports.export_validate(export).where(F.col("reason").isNotNull()).count()
    # each location's messages sit in one partition, in date then value order
    per_key = records.select(F.col("key").cast("string").alias("k"), "partition").distinct()
    assert per_key.count() == per_key.select("k").distinct().count()
    offsets = records.groupBy("partition").agg(F.min("offset").alias("lo"),
                                               F.max("offset").alias("hi"),
                                               F.count(F.lit(1)).alias("n")).collect()
    assert all(r["lo"] == 0 and r["hi"] == r["n"] - 1 for r in offsets)


def test_export_validate_reasons(spark, data_dir):
    export = read_table(spark, f"{data_dir}/odd", "sensor_export")
    checked = exports.export_validate(export)
    assert checked.count() == export.count()
    reasons = {r[0] for r in checked.select("reason").distinct().collect()}
    assert reasons <= {None, "empty_id", "bad_value", "bad_date", "bad_flag"}
    n_a = checked.where((F.col("reason") == "bad_value")).count()
    assert n_a == export.where((F.col("value") != "") & ~F.col("value").rlike(
        r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")).count()


def test_export_split_keeps_every_row_and_the_rejected_text(spark, data_dir):
    export = read_table(spark, f"{data_dir}/odd", "sensor_export")
    folder = fresh_folder(spark, "export-checked")
    back = exports.validate_export_to_tables(export, folder)
    checked = exports.export_validate(export)
    assert_same_rows(back.drop("valid", "original"), [tuple(r) for r in checked.collect()])
    good = spark.read.parquet(f"{folder}/valid=true")
    bad = spark.read.parquet(f"{folder}/valid=false")
    assert good.where(F.col("reason").isNotNull()).count() == 0
    assert good.count() + bad.count() == export.count()
    again = exports.export_validate(bad.select("original.*"))
    assert_same_rows(bad.drop("original"), [tuple(r) for r in again.collect()])


def test_running_aggregates_match_a_window_with_a_hot_group(spark):
    # made-up rows: group "hot" holds most of them, with nulls and ties
    rows = [("hot" if i % 5 else f"g{i % 7}", i % 11 if i % 13 else None, float(i % 17))
            for i in range(3000)] + [(None, 1, 2.0), (None, None, None)]
    df = spark.createDataFrame(rows, "g string, d int, v double")
    got = running_aggregates(df, ["g"], [F.asc_nulls_first("d"), F.asc_nulls_first("v")],
                             sums={"v": F.col("v")}, counts={"v": F.col("v")}, partitions=6)
    pdf = pd.DataFrame(rows, columns=["g", "d", "v"])
    pdf["_g"] = pdf["g"].fillna("~none")
    pdf = pdf.sort_values(["_g", "d", "v"], na_position="first", kind="stable")
    pdf["sum"] = pdf.groupby("_g")["v"].cumsum().fillna(0)
    pdf["cnt"] = pdf.groupby("_g")["v"].transform(lambda s: s.notna().cumsum())
    pdf["pos"] = pdf.groupby("_g").cumcount() + 1
    want = sorted(zip(pdf["g"].where(pdf["g"].notna(), None), pdf["pos"],
                      pdf["cnt"].astype(int)), key=str)
    have = sorted(((r["g"], r["position"], r["running_count_v"]) for r in got.collect()),
                  key=str)
    assert have == want
    # running sums agree for tie-free keys (position decides the order)
    by_pos = {(r["g"], r["position"]): r["running_sum_v"] for r in got.collect()}
    for g, pos, s in zip(pdf["g"].where(pdf["g"].notna(), None), pdf["pos"], pdf["sum"]):
        assert math.isclose(by_pos[(g, pos)], s, rel_tol=1e-9, abs_tol=1e-9)


def test_approximations_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    daily = read_table(spark, folder, "daily_summary")
    con = duck(folder)
    exact = dict((r[0], (r[1], r[2])) for r in con.execute(
        "SELECT state_name, count(DISTINCT (state_code, county_code, site_num)), "
        "count(DISTINCT (state_code, county_code, site_num, parameter_code, poc)) "
        "FROM daily_summary GROUP BY ALL").fetchall())
    for r in approx.approx_distinct_sites_per_state(daily).collect():
        s, p = exact[r["state_name"]]
        assert abs(r["sites_estimate"] - s) <= 0.05 * s
        assert abs(r["series_estimate"] - p) <= 0.05 * p
    q = approx.approx_pollutant_quantiles(daily).collect()
    values = daily.select("parameter_name", F.col("first_max_value")).toPandas()
    values["v"] = pd.to_numeric(values["first_max_value"].str.strip(), errors="coerce")
    values = values[values["v"].notna() & values["v"].map(math.isfinite)]
    for r in q:
        vs = sorted(values.loc[values["parameter_name"] == r["parameter_name"], "v"])
        n = len(vs)
        assert r["value_count"] == n
        for est, qq in ((r["median_estimate"], 0.5), (r["p98_estimate"], 0.98)):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_top_locations_are_the_heaviest_keys(spark, data_dir):
    messages = read_messages(spark, f"{data_dir}/sf0.01")
    got = approx.approx_top_locations(messages).collect()
    exact = (messages.where(F.col("key").isNotNull())
             .groupBy(F.col("key").cast("string").alias("k")).count()
             .orderBy(F.desc("count"), "k").limit(10).collect())
    assert [(r["key"], r["count_estimate"], r["rank"]) for r in got] == \
        [(r["k"], r["count"], i + 1) for i, r in enumerate(exact)]


def test_running_positions_are_whole_without_exchange_reuse(spark):
    """Ties, many slices and no reuse of exchanges: every row once, every position once."""
    from pyspark.sql import functions as F

    rows = spark.range(60_000).select((F.col("id") % 3).alias("g"), (F.col("id") % 7).alias("k"), "id")
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = running_aggregates(rows, ["g"], [F.asc("k")], partitions=64)
        assert got.select("g", "position").distinct().count() == got.select("id").distinct().count() == 60_000
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
