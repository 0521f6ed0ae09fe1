import pytest
from conftest import duck
from compare import assert_same_rows

from airshed.operators import series, summaries, versions
from airshed.sources.tables import read_table

SINGLE_INPUT = [
    (summaries, "monthly_city_average"), (summaries, "state_county_rollup"),
    (summaries, "distinct_sites_per_county"), (summaries, "pollutant_percentiles"),
    (summaries, "yearly_trend"), (summaries, "city_year_over_year"),
    (summaries, "county_top_cities"), (summaries, "value_histogram"),
    (summaries, "site_parameter_summary"), (summaries, "unit_conflicts"),
    (summaries, "coordinate_variants"),
    (series, "site_day_over_day_change"), (series, "exceedance_days"),
    (series, "longest_exceedance_run"), (series, "site_coverage"),
    (series, "missing_day_gaps"), (series, "daily_peak_site"),
    (series, "site_anomaly_flags"), (series, "gap_interpolation"),
    (series, "pollutant_pair_correlation"),
    (versions, "daily_dedupe"), (versions, "daily_latest_version"),
]
TWO_INPUTS = [(versions, "daily_upsert"), (versions, "revision_impact")]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", SINGLE_INPUT, ids=[n for _, n in SINGLE_INPUT])
def test_matches_sql(spark, data_dir, folder_name, module, name):
    folder = f"{data_dir}/{folder_name}"
    got = getattr(module, name)(read_table(spark, folder, "daily_summary"))
    assert_same_rows(got, duck(folder).execute(getattr(module, name.upper() + "_SQL")).fetchall())


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", TWO_INPUTS, ids=[n for _, n in TWO_INPUTS])
def test_merge_matches_sql(spark, data_dir, folder_name, module, name):
    folder = f"{data_dir}/{folder_name}"
    got = getattr(module, name)(read_table(spark, folder, "daily_summary"),
                                read_table(spark, folder, "daily_revisions"))
    assert_same_rows(got, duck(folder).execute(getattr(module, name.upper() + "_SQL")).fetchall())


def test_upsert_is_idempotent_and_order_free(spark, data_dir):
    folder = f"{data_dir}/odd"
    s = read_table(spark, folder, "daily_summary")
    r = read_table(spark, folder, "daily_revisions")
    once = versions.daily_upsert(s, r)
    twice = versions.daily_upsert(once, r)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    shuffled = versions.daily_upsert(s.repartition(7).sortWithinPartitions("first_max_value"),
                                     r.repartition(3))
    assert once.exceptAll(shuffled).count() == 0


def test_place_name_variants(spark, data_dir):
    daily = read_table(spark, f"{data_dir}/odd", "daily_summary")
    got = summaries.place_name_variants(daily).collect()
    assert got, "the odd table has case and blank variants"
    for row in got:
        assert row["variant_count"] == len(row["variants"]) >= 2
        assert row["variants"] == sorted(row["variants"], key=lambda s: s.encode())
        assert all(v.strip(" \t").lower() == row["norm_name"] for v in row["variants"])


def test_pivot_has_one_column_per_pollutant(spark, data_dir):
    daily = read_table(spark, f"{data_dir}/sf0.01", "daily_summary")
    wide = summaries.city_pollutant_pivot(daily)
    names = {r[0] for r in daily.select("parameter_name").distinct().collect() if r[0]}
    assert set(wide.columns) == {"city_name"} | names
    assert wide.count() == daily.select("city_name").distinct().count()


def test_correlation_of_a_constant_series_is_null(spark):
    values = {"Benzene": ["1.5", "1.5", "1.5"], "Toluene": ["2", "4", "7"]}
    rows = [("01", "001", site, name, f"2020-01-0{day + 1}", value if site == "a" else str(day))
            for site in "ab" for name in values for day, value in enumerate(values[name])]
    daily = spark.createDataFrame(rows, "state_code string, county_code string, site_num string, parameter_name string, "
                                        "date_local string, first_max_value string")
    got = {r.site_num: (r.pairs, r.pearson) for r in series.pollutant_pair_correlation(daily).collect()}
    assert got == {"a": (3, None), "b": (3, pytest.approx(1.0))}


def test_whole_rows_are_compared_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(versions, "TASK_ROWS", 100)
    rows = spark.range(0, 2000, 1, 1).selectExpr("CAST(id % 1000 AS STRING) AS a", "IF(id % 2 = 0, NULL, 'odd') AS b")
    single = versions.daily_dedupe(rows)
    assert single.count() == 1000 and single.rdd.getNumPartitions() == 21
    largest = single.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).max()
    assert largest <= 100
