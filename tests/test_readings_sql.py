"""Reading aggregates (as batch frames) against their DuckDB statements."""

import pytest
from conftest import duck
from compare import assert_same_rows

from airshed.functions import messages
from airshed.functions.messages import decode_readings
from airshed.operators import approx, exports
from airshed.operators import readings as R
from airshed.sources.tables import read_messages, read_table
from airshed.streaming import jobs

CASES = {
    "LINEAR_AQI_SQL": lambda d: R.linear_aqi(d).select(
        "partition", "offset", "pollutant_date", "pollutant_value", "aqi"),
    "STREAM_PEAK_SQL": R.stream_peak,
    "STREAM_AVERAGE_SQL": R.stream_average,
    "STREAM_READING_COUNT_SQL": R.stream_reading_count,
    "STREAM_DOMINANT_POLLUTANT_SQL": R.stream_dominant_pollutant,
    "STREAM_AQI_SUMMARY_SQL": R.stream_aqi_summary,
    "STREAM_LOCATION_STATS_SQL": R.stream_location_stats,
    "STREAM_LOCATION_LATEST_SQL": R.stream_location_latest,
    "STREAM_FIRST_SEEN_SQL": R.stream_first_seen,
    "STREAM_LATE_READINGS_SQL": R.stream_late_readings,
    "STREAM_CORRUPT_RATE_SQL": R.stream_corrupt_rate,
    "STREAM_EXCEEDANCE_ALERTS_SQL": R.stream_exceedance_alerts,
    "READINGS_DAILY_ROLLUP_SQL": lambda rows: R.readings_daily_rollup(R.rollup_parts(rows)),
    "STREAM_DAILY_AVERAGE_SQL": lambda rows: R.stream_daily_average(R.daily_parts(rows)),
    "STREAM_HOURLY_WINDOW_SQL": lambda rows: R.stream_hourly_window(R.hourly_parts(rows)),
    "STREAM_SLIDING_24H_SQL": lambda rows: R.stream_sliding_24h(R.hourly_parts(rows)),
    "STREAM_SENSOR_SESSIONS_SQL": lambda rows: R.stream_sensor_sessions(R.session_parts(rows)),
}


@pytest.fixture(scope="module")
def decoded(spark, data_dir):
    return decode_readings(read_messages(spark, f"{data_dir}/sf0.01")).persist()


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(f"{data_dir}/sf0.01")


def test_decode_matches_sql(decoded, con):
    assert_same_rows(decoded.drop("timestamp"), con.execute(messages.DECODE_READINGS_SQL).fetchall())


@pytest.mark.parametrize("name", sorted(CASES))
def test_reading_aggregate_matches_sql(decoded, con, name):
    assert_same_rows(CASES[name](decoded), con.execute(getattr(R, name)).fetchall())


def test_dedupe_and_top_keys_match_sql(spark, data_dir, con):
    records = read_messages(spark, f"{data_dir}/sf0.01")
    assert_same_rows(jobs.batch_dedupe(records), con.execute(R.STREAM_DEDUPE_SQL).fetchall())
    assert_same_rows(approx.approx_top_locations(records),
                     con.execute(approx.APPROX_TOP_LOCATIONS_SQL).fetchall())


def test_export_validate_matches_sql(spark, data_dir):
    for name in ("sf0.01", "odd"):
        folder = f"{data_dir}/{name}"
        assert_same_rows(exports.export_validate(read_table(spark, folder, "sensor_export")),
                         duck(folder).execute(exports.EXPORT_VALIDATE_SQL).fetchall())


def test_locations_per_day_within_five_percent(decoded):
    from pyspark.sql import functions as F

    from airshed.functions.values import utc_day
    est = {r["day"]: (r["exact_records"], r["locations_estimate"])
           for r in R.approx_distinct_locations_per_day(decoded).collect()}
    rows = decoded.where(F.col("pollutant_date").isNotNull()
                         & F.col("pollutant_location_id").isNotNull())
    exact = rows.groupBy(utc_day("pollutant_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("pollutant_location_id").alias("d"))
    for r in exact.collect():
        n, e = est[r["day"]]
        assert n == r["n"] and abs(e - r["d"]) <= 0.05 * r["d"]
    assert len(est) == exact.count()


def test_first_unit_is_one_seen_with_its_pollutant(decoded):
    seen = {(r[0], r[1]) for r in decoded.select("pollutant_parameter", "pollutant_unit")
            .distinct().collect()}
    got = R.pollutant_first_unit(decoded).collect()
    assert {r[0] for r in got} == {p for p, _ in seen}
    assert all((r[0], r[1]) in seen for r in got)


def test_odd_topic_decodes_and_aggregates_like_sql(spark, data_dir):
    folder = f"{data_dir}/odd"
    c = duck(folder)
    d = decode_readings(read_messages(spark, folder))
    assert_same_rows(d.drop("timestamp"), c.execute(messages.DECODE_READINGS_SQL).fetchall())
    for name in ("STREAM_PEAK_SQL", "READINGS_DAILY_ROLLUP_SQL", "STREAM_SENSOR_SESSIONS_SQL"):
        assert_same_rows(CASES[name](d), c.execute(getattr(R, name)).fetchall())
    assert_same_rows(jobs.batch_dedupe(read_messages(spark, folder)),
                     c.execute(R.STREAM_DEDUPE_SQL).fetchall())
