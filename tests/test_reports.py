import math

import pytest
from conftest import duck
from compare import assert_same_rows
from fixtures import golden_daily

from airshed.operators import reports as R
from airshed.sources.tables import read_table

REPORTS = ["city_pollutant_totals", "city_yearly_average", "top_cities", "top_location",
           "max_daily_pollutants", "top_years", "county_record_counts", "county_average",
           "county_pollutant_range", "top_pollution_ranges", "county_pollutant_rank",
           "county_running_average", "window_extremes", "window_row_number"]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_golden_totals_and_averages(spark):
    d = golden_daily(spark)
    assert sorted(rows(R.city_pollutant_totals(d)), key=str) == sorted([
        ("Alder", "Benzene", 120.0), ("Alder", "Lead", 2.0), ("Birch", "Benzene", 5.0),
        ("Birch", "Lead", 2.0), ("Birch", "Toluene", None), (None, "Benzene", 8.0)], key=str)
    assert sorted(rows(R.city_yearly_average(d)), key=str) == sorted([
        ("Alder", "Benzene", 2015, 9.5), ("Alder", "Benzene", 2016, 101.0),
        ("Alder", "Lead", 2015, 2.0), ("Birch", "Benzene", 2015, 5.0),
        ("Birch", "Lead", 2016, 2.0), ("Birch", "Toluene", 2015, None),
        (None, "Benzene", 2016, 8.0)], key=str)


def test_golden_top_k(spark):
    d = golden_daily(spark)
    assert rows(R.top_cities(d)) == [("Alder", 122.0), (None, 8.0), ("Birch", 7.0)]
    assert rows(R.top_location(d)) == [("40.5", "-73.5", 122.0)]
    assert rows(R.max_daily_pollutants(d)) == [(3,)]
    assert rows(R.top_years(d)) == [("2016", 37.0), ("2015", 6.5)]
    assert rows(R.county_record_counts(d)) == [("North", 4), ("South", 4)]
    assert rows(R.county_average(d)) == [("North", 30.5), ("South", 5.0)]


def test_golden_ranges_compare_text(spark):
    d = golden_daily(spark)
    assert sorted(rows(R.county_pollutant_range(d)), key=str) == sorted([
        ("North", "Benzene", "9", "10", -1.0), ("North", "Lead", "2", "2", 0.0),
        ("South", "Benzene", "8", "5", 3.0), ("South", "Lead", "2", "2", 0.0),
        ("South", "Toluene", None, None, None)], key=str)
    assert rows(R.top_pollution_ranges(d)) == [
        ("North", "Benzene", 101.0, 9.0, 92.0), ("South", "Benzene", 8.0, 5.0, 3.0),
        ("North", "Lead", 2.0, 2.0, 0.0), ("South", "Lead", 2.0, 2.0, 0.0),
        ("South", "Toluene", None, None, None)]


def test_golden_rank(spark):
    got = sorted(rows(R.county_pollutant_rank(golden_daily(spark))), key=str)
    assert got == sorted([("North", "Benzene", 40.0, 1), ("South", "Benzene", 6.5, 2),
                          ("North", "Lead", 2.0, 1), ("South", "Lead", 2.0, 1),
                          ("South", "Toluene", None, 1)], key=str)


def test_empty_input(spark):
    d = golden_daily(spark).limit(0)
    assert rows(R.max_daily_pollutants(d)) == [(None,)]
    assert rows(R.top_cities(d)) == []
    assert rows(R.county_record_counts(d)) == []


def test_nan_ranks_above_numbers(spark):
    d = golden_daily(spark).union(golden_daily(spark).limit(1).selectExpr(
        *[c if c not in ("city_name", "first_max_value") else
          ("'Cedar' AS city_name" if c == "city_name" else "' NaN ' AS first_max_value")
          for c in golden_daily(spark).columns]))
    first = rows(R.top_cities(d))[0]
    assert first[0] == "Cedar" and math.isnan(first[1])


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_reports_match_sql(spark, data_dir, folder_name, name):
    folder = f"{data_dir}/{folder_name}"
    got = getattr(R, name)(read_table(spark, folder, "daily_summary"))
    assert_same_rows(got, duck(folder).execute(getattr(R, name.upper() + "_SQL")).fetchall())


def test_county_counts_sum_to_rows(spark, data_dir):
    daily = read_table(spark, f"{data_dir}/odd", "daily_summary")
    total = sum(r["count"] for r in R.county_record_counts(daily).collect())
    assert total == daily.count()
