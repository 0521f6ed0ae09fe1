"""The site directory and nearest sites, against SQL and plain searches."""

import math
import random

from compare import assert_same_rows
from conftest import duck

from airshed.operators import sites, summaries, versions
from airshed.plans import daily as plans
from airshed.session import fresh_folder
from airshed.sources.store import TableStore


def _plain_distance(a, b):
    """Haversine distance of two (latitude, longitude) pairs in km."""
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_site_is_exact_near_and_far(spark):
    draw = random.Random(3)
    spots = [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)]  # invented positions
    spots += [(10.0, 179.99), (10.0, -170.0), (90.0, 0.0), (-90.0, 50.0), (0.0, 0.0), (0.0, 0.0)]
    spots += [(40 + draw.random() / 50, -100 + draw.random() / 50) for _ in range(60)]  # a dense town
    placed = [(f"{i:03d}", "1", "1", *spot) for i, spot in enumerate(spots)]
    places = [(10.0, -179.99), (89.9, 170.0), (-89.0, -120.0), (0.0, 0.0), (0.0, 180.0), (40.01, -99.99)]
    places += [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)]
    got = sites.nearest_sites(
        spark.createDataFrame([(str(i), *place) for i, place in enumerate(places)],
                              "location_id string, latitude double, longitude double"),
        spark.createDataFrame(placed, "state_code string, county_code string, site_num string, "
                                      "latitude double, longitude double")).collect()
    assert len(got) == len(places)
    for row in got:
        distances = [(_plain_distance(places[int(row.location_id)], spot[3:]), spot[0]) for spot in placed]
        best = min(distances)
        assert abs(row.distance_km - best[0]) < 1e-6
        assert row.state_code == min(code for far, code in distances if far < best[0] + 1e-9)


def test_no_site_has_a_position(spark, odd_dir):
    daily = spark.read.parquet(f"{odd_dir}/daily_summary.parquet").limit(0)
    export = spark.read.parquet(f"{odd_dir}/sensor_export.parquet")
    assert sites.sensor_nearest_monitor(export, daily).count() == 0
    assert sites.site_directory(daily).count() == 0


def test_queries_on_odd_rows(spark, odd_dir):
    con = duck(odd_dir)
    for name, sql in (("site_directory", sites.SITE_DIRECTORY_SQL),
                      ("sensor_nearest_monitor", sites.SENSOR_NEAREST_MONITOR_SQL),
                      ("unit_normalized_totals", summaries.UNIT_NORMALIZED_TOTALS_SQL),
                      ("daily_version_history", versions.DAILY_VERSION_HISTORY_SQL)):
        result = con.execute(sql)
        columns = [column[0] for column in result.description]
        assert_same_rows(getattr(plans, name)(spark, odd_dir), result.fetchall(), columns)


def test_history_holds_the_merged_table_and_repeats_change_nothing(spark, odd_dir):
    store = TableStore(spark, fresh_folder(spark, "history"))
    summary, revisions = (spark.read.parquet(f"{odd_dir}/daily_{name}.parquet") for name in ("summary", "revisions"))
    first = plans.history_into_store(store, summary, revisions)
    again = plans.history_into_store(store, summary, revisions)
    assert first.count() == again.count() and first.exceptAll(again).count() == 0
    latest = again.where("valid_to IS NULL").drop("valid_to").withColumnRenamed("valid_from", "date_of_last_change")
    merged = versions.daily_upsert(summary, revisions).select(latest.columns)
    assert latest.count() == merged.count() and latest.exceptAll(merged).count() == 0
