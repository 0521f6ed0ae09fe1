import datetime
import uuid
from concurrent.futures import ThreadPoolExecutor

from fixtures import STREAM_BATCH_1, STREAM_BATCH_2, messages

from airshed.functions.messages import decode_readings
from airshed.operators import readings as R
from airshed.plans.stream import run_stream_reports
from airshed.session import work_root
from airshed.sources.store import TableStore
from airshed.streaming import jobs

MIDNIGHT = datetime.datetime(2023, 1, 1)
ONE_AM = datetime.datetime(2023, 1, 1, 1)


def _topic(spark, *batches):
    folder = f"{work_root(spark)}/topic-{uuid.uuid4().hex[:8]}"
    offset = 0
    for i, lines in enumerate(batches):
        messages(spark, lines, first_offset=offset, broker_hour=2 + i) \
            .coalesce(1).write.mode("append").parquet(folder)
        offset += len(lines)
    return folder


def _add_batch(spark, folder, lines, offset, hour):
    messages(spark, lines, first_offset=offset, broker_hour=hour) \
        .coalesce(1).write.mode("append").parquet(folder)


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_running_aggregates_across_batches_and_restart(spark):
    folder = _topic(spark, STREAM_BATCH_1)
    root = f"{work_root(spark)}/run-{uuid.uuid4().hex[:8]}"
    source = jobs.TopicSource(folder=folder)
    first = jobs.replay(spark, source, R.stream_peak, "upsert", "peak", ["pollutant_date"],
                        root=root)
    assert _rows(first, "pollutant_date", "concentration") == sorted(
        [(MIDNIGHT, 20.0), (ONE_AM, 25.0)], key=str)
    _add_batch(spark, folder, STREAM_BATCH_2, 4, 3)
    final = jobs.replay(spark, source, R.stream_peak, "upsert", "peak", ["pollutant_date"],
                        root=root)
    assert _rows(final, "pollutant_date", "concentration") == sorted(
        [(MIDNIGHT, 60.0), (ONE_AM, 25.0)], key=str)


def test_stream_equals_batch_for_every_running_report(spark):
    folder = _topic(spark, STREAM_BATCH_1, STREAM_BATCH_2)
    batch = decode_readings(spark.read.parquet(folder))
    cases = [
        (R.stream_reading_count, ["pollutant_date"]),
        (R.stream_dominant_pollutant, ["pollutant_date"]),
        (R.stream_aqi_summary, ["pollutant_date"]),
        (lambda r: R.stream_average(r, keep_parameter=True),
         ["pollutant_date", "pollutant_parameter"]),
        (R.stream_location_stats, ["pollutant_location_id", "pollutant_parameter"]),
    ]
    for build, keys in cases:
        source = jobs.TopicSource(folder=folder, max_files_per_trigger=1)
        got = jobs.replay(spark, source, build, "upsert", "t", keys)
        want = build(batch)
        assert got.exceptAll(want.select(*got.columns)).count() == 0
        assert want.count() == got.count()
    counts = jobs.replay(spark, jobs.TopicSource(folder=folder), R.stream_reading_count,
                         "upsert", "c", ["pollutant_date"])
    assert _rows(counts, "pollutant_date", "aqi_count") == sorted(
        [(MIDNIGHT, 4), (ONE_AM, 1)], key=str)


def test_overwrite_sink_keeps_only_last_batch_groups(spark):
    folder = _topic(spark, STREAM_BATCH_1)
    root = f"{work_root(spark)}/run-{uuid.uuid4().hex[:8]}"
    source = jobs.TopicSource(folder=folder)
    jobs.replay(spark, source, R.stream_peak, "overwrite", "peak", root=root)
    _add_batch(spark, folder, STREAM_BATCH_2, 4, 3)
    table = jobs.replay(spark, source, R.stream_peak, "overwrite", "peak", root=root)
    assert _rows(table, "pollutant_date", "concentration") == [(MIDNIGHT, 60.0)]


def test_replayed_upsert_batch_changes_nothing(spark):
    store = TableStore(spark, f"{work_root(spark)}/store-{uuid.uuid4().hex[:8]}")
    rows = spark.createDataFrame([(MIDNIGHT, 1.0), (None, 2.0)],
                                 "pollutant_date timestamp, concentration double")
    store.merge("peak", rows, ["pollutant_date"], version=0)
    update = spark.createDataFrame([(None, 5.0)], "pollutant_date timestamp, concentration double")
    store.merge("peak", update, ["pollutant_date"], version=1)
    store.merge("peak", update.selectExpr("pollutant_date", "concentration + 1 AS concentration"),
                ["pollutant_date"], version=1)
    assert _rows(store.read("peak"), "pollutant_date", "concentration") == sorted(
        [(MIDNIGHT, 1.0), (None, 5.0)], key=str)


def test_merges_write_only_changed_groups(spark, monkeypatch):
    monkeypatch.setattr("airshed.sources.store.CHANGES_KEPT", 3)
    store = TableStore(spark, f"{work_root(spark)}/store-{uuid.uuid4().hex[:8]}")
    expected, parts = {}, []
    for version in range(7):  # made-up groups, one of them with a null key
        rows = {None if k == 0 else k: version for k in (range(50) if version == 0 else (0, version, 50 + version))}
        store.merge("t", spark.createDataFrame(list(rows.items()), "k int, v int"), ["k"],
                    version=version, writer="q")
        expected |= rows
        assert {r.k: r.v for r in store.read("t").collect()} == expected
        assert store.read("t").count() == len(expected)
        parts.append(store.parts("t"))
    assert parts == [1, 2, 3, 4, 1, 2, 3]  # written whole at first and after three merges
    store.append("t", spark.createDataFrame([(1, 99)], "k int, v int"))
    assert store.read("t").count() == len(expected) + 1


def test_daily_windows_closed_and_late_reading_counted(spark):
    folder = _topic(spark, STREAM_BATCH_1, STREAM_BATCH_2)
    source = jobs.TopicSource(folder=folder, max_files_per_trigger=1)
    got = jobs.replay_parts(spark, source, R.daily_parts, R.stream_daily_average, "daily")
    assert _rows(got, "day_start", "pollutant_parameter", "concentration") == sorted(
        [(MIDNIGHT, "pm25", 28.75), (MIDNIGHT, "o3", 0.5)], key=str)


def test_windows_are_exact_in_any_order_and_after_a_drained_replay(spark):
    # Made-up readings: one dated far in the future comes first, old days come last.
    day = "7,Alder,pm25,{},{}T00:30:00+00:00,ug/m3,1,1,US,Alder,False,False,a,b"
    folder = _topic(spark, [day.format(9, "2099-01-01")], [day.format(4, "2023-01-09")],
                    [day.format(2, "2023-01-01")])
    source = jobs.TopicSource(folder=folder, max_files_per_trigger=1)
    pairs = [(R.daily_parts, R.stream_daily_average), (R.hourly_parts, R.stream_hourly_window),
             (R.hourly_parts, R.stream_sliding_24h), (R.session_parts, R.stream_sensor_sessions),
             (R.rollup_parts, R.readings_daily_rollup)]
    roots = [f"{work_root(spark)}/run-{uuid.uuid4().hex[:8]}" for _ in pairs]
    for (part, whole), root in zip(pairs, roots):
        jobs.replay_parts(spark, source, part, whole, "t", root=root)
    _add_batch(spark, folder, [day.format(6, "2023-01-01")], 3, 9)
    batch = decode_readings(spark.read.parquet(folder))
    for (part, whole), root in zip(pairs, roots):
        got = jobs.replay_parts(spark, source, part, whole, "t", root=root)
        assert _rows(got, *got.columns) == _rows(whole(part(batch)), *got.columns)


def test_commits_of_concurrent_writers_are_all_kept(spark):
    store = TableStore(spark, f"{work_root(spark)}/store-{uuid.uuid4().hex[:8]}")

    def write(name):
        for version in range(4):
            store.append(name, spark.range(1), version=version, writer=name)

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(write, ["a", "b", "c"]))
    assert [store.read(name).count() for name in ("a", "b", "c")] == [4, 4, 4]


def test_batches_of_a_new_query_are_not_taken_for_old_ones(spark):
    store = TableStore(spark, f"{work_root(spark)}/store-{uuid.uuid4().hex[:8]}")
    for writer in ("first", "second", "second"):
        store.append("t", spark.range(2), version=0, writer=writer)
    assert store.read("t").count() == 4


def test_running_groups_accept_records_of_any_delay(spark):
    late = ["9,Late,pm25,99,2022-12-20T00:00:00+00:00,ug/m3,1,1,US,Alder,False,False,a,b"]
    folder = _topic(spark, STREAM_BATCH_1, late)
    source = jobs.TopicSource(folder=folder, max_files_per_trigger=1)
    peaks = jobs.replay(spark, source, R.stream_peak, "upsert", "peak", ["pollutant_date"])
    assert datetime.datetime(2022, 12, 20) in {r["pollutant_date"] for r in peaks.collect()}


def test_stream_reports_resume(spark):
    folder = _topic(spark, STREAM_BATCH_1)
    root = f"{work_root(spark)}/reports-{uuid.uuid4().hex[:8]}"
    run_stream_reports(spark, jobs.TopicSource(folder=folder), root)
    _add_batch(spark, folder, STREAM_BATCH_2, 4, 3)
    counts = {r["table_name"]: r["row_count"] for r in
              run_stream_reports(spark, jobs.TopicSource(folder=folder), root).collect()}
    assert counts == {"stream_peak": 2, "stream_average": 3, "stream_reading_count": 2}
    store = TableStore(spark, f"{root}/store")
    assert _rows(store.read("air_quality_index"), "pollutant_date", "aqi_count") == sorted(
        [(MIDNIGHT, 4), (ONE_AM, 1)], key=str)


def test_dedupe_drops_copies_within_an_hour(spark):
    line = STREAM_BATCH_1[0]
    rows = messages(spark, [line, line, line, STREAM_BATCH_1[1]])
    # copies at 0s, 1s and 2s: the second and third fall within an hour
    folder = f"{work_root(spark)}/topic-{uuid.uuid4().hex[:8]}"
    rows.coalesce(1).write.parquet(folder)
    later = messages(spark, [line], first_offset=10, broker_hour=5)
    later.coalesce(1).write.mode("append").parquet(folder)
    got = jobs.replay_parts(spark, jobs.TopicSource(folder=folder, max_files_per_trigger=1),
                            jobs.delivered, jobs.batch_dedupe, "kept", decode=False)
    assert sorted(r["offset"] for r in got.collect()) == [0, 3, 10]
    batch = jobs.batch_dedupe(spark.read.parquet(folder))
    assert sorted(r["offset"] for r in batch.collect()) == [0, 3, 10]


def test_publish_then_land_round_trip(spark, data_dir):
    from pyspark.sql import functions as F

    from airshed.operators import exports
    from airshed.plans.readings import land_readings
    from airshed.streaming.topic import publish

    export = spark.read.parquet(f"{data_dir}/odd/sensor_export.parquet")
    topic = f"{work_root(spark)}/topic-{uuid.uuid4().hex[:8]}"
    publish(exports.publish_messages(export), folder=topic)
    store, query = land_readings(spark, jobs.TopicSource(folder=topic),
                                 f"{work_root(spark)}/landing-{uuid.uuid4().hex[:8]}")
    query.awaitTermination()
    landed = store.read("readings")
    good = exports.export_validate(export).where(F.col("reason").isNull())
    assert landed.count() == good.count()
    quarantined = store.read("quarantine").count() if store.exists("quarantine") else 0
    assert landed.count() + quarantined == export.count()
    pairs = landed.select("pollutant_location_id", "pollutant_parameter", "pollutant_value",
                          "pollutant_date").exceptAll(
        good.select("location_id", "parameter", "value", "event_time"))
    assert pairs.count() == 0
