"""Deliveries that are checked and taken into the reports, and levels between sites."""

import random

from compare import assert_same_rows
from conftest import duck
from pyspark.sql import functions as F
from test_sites import _plain_distance

from airshed.operators import arrivals, reports, sites, versions
from airshed.plans import daily as plans
from airshed.plans.batch import BATCH_REPORTS, CURRENT_ROWS, take_in_rows
from airshed.schemas import DAILY_COLUMNS, NATURAL_KEY
from airshed.session import fresh_folder
from airshed.sources.store import TableStore


def _tables(spark, folder):
    return [spark.read.parquet(f"{folder}/daily_{name}.parquet") for name in ("summary", "revisions")]


def test_queries_on_odd_rows(spark, odd_dir):
    con = duck(odd_dir)
    for name, sql in (("revised_reports", arrivals.REVISED_REPORTS_SQL), ("delivery_check", arrivals.DELIVERY_CHECK_SQL),
                      ("pollution_surface", sites.POLLUTION_SURFACE_SQL)):
        result = con.execute(sql)
        columns = [column[0] for column in result.description]
        assert_same_rows(getattr(plans, name)(spark, odd_dir), result.fetchall(), columns)


def test_reports_follow_the_current_rows(spark, odd_dir):
    summary, revisions = _tables(spark, odd_dir)
    store = TableStore(spark, fresh_folder(spark, "reports"))
    take_in_rows(store, summary)
    first = take_in_rows(store, summary, revisions)
    again = take_in_rows(store, summary, revisions.union(revisions))
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    merged = versions.daily_upsert(summary, revisions)
    assert first.count() == merged.count() and first.select(merged.columns).exceptAll(merged).count() == 0
    for name in BATCH_REPORTS:
        assert_same_rows(store.read(reports.REPORT_TABLES[name]), getattr(reports, name)(store.read(CURRENT_ROWS)).collect())


def test_a_broken_delivery_is_held_back(spark, odd_dir):
    summary, revisions = _tables(spark, odd_dir)
    store = TableStore(spark, fresh_folder(spark, "check"))
    checked = plans.merge_if_sound(store, summary, revisions.selectExpr("'99' AS state_code", "* EXCEPT (state_code)"))
    states = checked.where("column_name = 'state_code'").first()
    assert (states.new_values, states.exceeded) == (1, True) and abs(states.drift - 1) < 1e-9
    assert not store.exists("daily_curated")
    assert plans.merge_if_sound(store, summary, summary).where("drift > 1e-9 OR new_values > 0").isEmpty()
    assert store.exists("daily_curated")
    none = arrivals.delivery_check(summary.limit(0), revisions.limit(0)).collect()
    assert len(none) == 29 and {(row.nulls_new, row.drift) for row in none} == {(0.0, 0.0)}


def test_cells_near_sites_are_exact_everywhere(spark):
    draw = random.Random(5)
    spots = [(90.0, 10.0), (-90.0, 0.0), (89.2, -100.0), (10.5, 179.9), (10.5, -180.0), (0.5, 0.5), (0.0, 180.0)]
    spots += [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(8)]  # invented positions
    frame = spark.createDataFrame([(i, *spot) for i, spot in enumerate(spots)], "i int, latitude double, longitude double")
    for radius in (60.0, 700.0):
        got = [(row.i, row.cell_lat, row.cell_lon) for row in sites.cells_near(frame, radius).collect()]
        want = {(i, a, o) for i, spot in enumerate(spots) for a in range(-90, 90) for o in range(-180, 180)
                if _plain_distance(spot, (a + 0.5, o + 0.5)) <= radius}
        assert len(got) == len(want) and set(got) == want


def test_current_rows_are_chosen_in_one_shuffle(spark):
    rows = [("01", "001", "1", "1", "1", "24 HOUR", None, date, value, city) for date, value, city in
            [("2020-01-01", "9", "a"), ("2020-01-02", "1", "b"), ("2020-01-02", "1", None), ("2020-01-02", None, "a")]]
    names = [*NATURAL_KEY, "date_of_last_change", "first_max_value", "city_name"]
    given = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in names))
    daily = given.select(*(name if name in names else F.lit(None).cast("string").alias(name) for name in DAILY_COLUMNS))
    current = arrivals.current_rows(daily.unionByName(daily))
    assert [(r.date_of_last_change, r.first_max_value, r.city_name) for r in current.collect()] == [("2020-01-02", "1", None)]
    plan = current._jdf.queryExecution().executedPlan().toString()
    final = plan.split("Initial Plan")[0]
    assert final.count("Exchange") == 1 and "SortAggregate" not in final
