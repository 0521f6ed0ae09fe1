import uuid

from pyspark.sql import functions as F

from airshed.operators import curate
from airshed.plans.batch import BATCH_REPORTS, run_batch_reports
from airshed.schemas import CURATION_DROPPED, DAILY_COLUMNS
from airshed.session import work_root
from airshed.sources.store import TableStore
from airshed.sources.tables import read_table, table_path


def _fresh(spark, name):
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def _same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_raw_ingest_round_trips_odd_text(spark, data_dir):
    landing = table_path(f"{data_dir}/odd", "daily_summary")
    raw = _fresh(spark, "raw")
    back = curate.raw_ingest(spark, landing, raw)
    source = spark.read.parquet(landing)
    assert back.columns == DAILY_COLUMNS
    assert back.count() == source.count()
    assert _same_multiset(back, source)
    again = curate.raw_ingest(spark, landing, raw)
    assert again.count() == source.count()


def test_curate_drops_nine_columns_only(spark, data_dir):
    landing = table_path(f"{data_dir}/odd", "daily_summary")
    raw = _fresh(spark, "raw")
    curate.raw_ingest(spark, landing, raw)
    processed = curate.curate_daily(spark, raw, _fresh(spark, "processed"))
    assert processed.columns == [c for c in DAILY_COLUMNS if c not in CURATION_DROPPED]
    source = spark.read.parquet(landing).select(*processed.columns)
    assert _same_multiset(processed, source)


def test_validate_splits_every_row(spark, data_dir):
    daily = read_table(spark, f"{data_dir}/odd", "daily_summary")
    checked = curate.daily_validate(daily)
    assert checked.count() == daily.count()
    reasons = {r[0] for r in checked.select("reason").distinct().collect()}
    assert reasons <= {None, "bad_date", "bad_value", "bad_coordinates"}
    assert checked.where(F.col("valid") != F.col("reason").isNull()).count() == 0
    folder = _fresh(spark, "checked")
    back = curate.validate_to_tables(daily, folder)
    assert _same_multiset(back.drop("original"), checked)
    good = spark.read.parquet(f"{folder}/valid=true")
    bad = spark.read.parquet(f"{folder}/valid=false")
    assert good.count() == checked.where("valid").count() > 0
    again = curate.daily_validate(bad.select("original.*")).drop("valid")
    assert _same_multiset(again, bad.drop("original"))


def test_validate_accepts_an_empty_table(spark, data_dir):
    daily = read_table(spark, f"{data_dir}/odd", "daily_summary").limit(0)
    assert curate.validate_to_tables(daily, _fresh(spark, "checked")).count() == 0


def test_curate_by_year_prunes_folders(spark, data_dir):
    daily = read_table(spark, f"{data_dir}/odd", "daily_summary")
    zone = _fresh(spark, "by-year")
    counts = curate.curate_by_year(spark, daily, zone)
    assert sum(r["row_count"] for r in counts.collect()) == daily.count()
    one_year = spark.read.parquet(zone).where(F.col("year") == 2010)
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2010" in plan
    want = curate.typed_daily(daily).where(F.year("date_local") == 2010).count()
    assert one_year.count() == want


def test_batch_job_replaces_nine_tables(spark, data_dir):
    root = _fresh(spark, "batch")
    store = TableStore(spark, f"{root}/results")
    landing = table_path(f"{data_dir}/sf0.001", "daily_summary")
    first = {r[0]: r[1] for r in run_batch_reports(
        spark, landing, f"{root}/raw", f"{root}/processed", store).collect()}
    again = {r[0]: r[1] for r in run_batch_reports(
        spark, landing, f"{root}/raw", f"{root}/processed", store).collect()}
    assert set(first) == set(BATCH_REPORTS) and first == again
    assert first["max_daily_pollutants"] == 1 and first["top_cities"] == 5


def test_store_commits_tables_together(spark):
    store = TableStore(spark, _fresh(spark, "store"))
    a = spark.range(3).withColumnRenamed("id", "x")
    store.replace_all({"t1": a, "t2": a})

    class Boom(Exception):
        pass

    def failing(name, df):
        if name == "t2":
            raise Boom()
        return original(name, df)

    original = store.stage
    store.stage = failing
    try:
        store.replace_all({"t1": spark.range(10).withColumnRenamed("id", "x"), "t2": a})
    except Boom:
        pass
    store.stage = original
    assert store.read("t1").count() == 3 and store.read("t2").count() == 3


def test_validate_year_folders_and_names_match_sql(spark, data_dir):
    from conftest import duck
    from compare import assert_same_rows

    from airshed.operators import exports, summaries
    for name in ("sf0.01", "odd"):
        folder = f"{data_dir}/{name}"
        con = duck(folder)
        daily = read_table(spark, folder, "daily_summary")
        assert_same_rows(curate.daily_validate(daily),
                         con.execute(curate.DAILY_VALIDATE_SQL).fetchall())
        assert_same_rows(curate.curate_by_year(spark, daily, _fresh(spark, "by-year")),
                         con.execute(curate.CURATE_BY_YEAR_SQL).fetchall())
        assert_same_rows(summaries.place_name_variants(daily),
                         con.execute(summaries.PLACE_NAME_VARIANTS_SQL).fetchall())
        export = read_table(spark, folder, "sensor_export")
        published = exports.publish_messages(export).select(
            F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
        assert_same_rows(published, con.execute(exports.PUBLISH_READINGS_SQL).fetchall())


def test_landing_csv_is_read_by_header(spark, tmp_path, odd_dir):
    from airshed.schemas import DAILY_SCHEMA
    from airshed.sources.tables import read_landing, write_csv_zone

    daily = spark.read.parquet(f"{odd_dir}/daily_summary.parquet")
    write_csv_zone(daily.select(*reversed(daily.columns)), str(tmp_path / "landing"))
    landed = read_landing(spark, str(tmp_path / "landing"))
    assert landed.columns == DAILY_SCHEMA.names
    assert landed.exceptAll(daily.select(landed.columns)).count() == 0
    assert landed.count() == daily.count()
