"""Windowed jobs over several micro-batches, with restarts and late records (all readings are made up)."""

import uuid

import pytest
from conftest import duck
from compare import assert_same_rows
from fixtures import messages

from airshed.functions.messages import decode_readings
from airshed.operators import readings as R
from airshed.plans import readings as plans
from airshed.session import work_root
from airshed.streaming import jobs, windows

LINE = "7,Alder,pm25,{},{}T{:02}:30:00+00:00,ug/m3,1,1,US,Alder,False,False,a,b"
JOBS = {"daily": (windows.DAILY_AVERAGE, R.daily_parts, R.stream_daily_average),
        "hourly": (windows.HOURLY, R.hourly_parts, R.stream_hourly_window),
        "sliding": (windows.SLIDING_24H, R.hourly_parts, R.stream_sliding_24h),
        "sessions": (windows.SESSIONS, R.session_parts, R.stream_sensor_sessions)}


def _send(spark, folder, lines, offset):
    messages(spark, lines, first_offset=offset).coalesce(1).write.mode("append").parquet(folder)


def _new(spark, kind):
    return f"{work_root(spark)}/{kind}-{uuid.uuid4().hex[:8]}"


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_a_day_is_written_once_its_lateness_has_passed_and_corrected_later(spark):
    folder, root = _new(spark, "topic"), _new(spark, "run")
    source = jobs.TopicSource(folder=folder, max_files_per_trigger=1)
    table = windows.WindowTable(windows.TableStore(spark, f"{root}/store"), windows.DAILY_AVERAGE, "daily")

    def run():  # ends without writing open days, as a query does that is stopped
        windows.start_windows(spark, source, windows.DAILY_AVERAGE, "daily", root, trigger=None)[1].awaitTermination()
        return {r.day_start.day: r.concentration for r in table.read().collect()}

    _send(spark, folder, [LINE.format(2, "2023-01-01", 1), LINE.format(4, "2023-01-01", 2)], 0)
    assert run() == {}
    _send(spark, folder, [LINE.format(9, "2023-01-08", 23)], 2)
    assert run() == {}
    _send(spark, folder, [LINE.format(5, "2023-01-09", 0)], 3)
    assert run() == {1: 3.0}
    assert table.store.read(table.open).count() == 2  # only days that may still change are held
    _send(spark, folder, [LINE.format(12, "2023-01-01", 3)], 4)
    assert run() == {1: 6.0}
    table.close()
    table.close()
    assert run() == {1: 6.0, 8: 9.0, 9: 5.0}
    _send(spark, folder, [LINE.format(11, "2023-01-08", 3)], 5)
    run()
    table.close()
    assert run() == {1: 6.0, 8: 10.0, 9: 5.0}


@pytest.mark.parametrize("name", JOBS)
def test_result_equals_the_batch_result_in_any_order(spark, name):
    job, parts, whole = JOBS[name]
    folder, root = _new(spark, "topic"), _new(spark, "run")
    days = [("2023-03-01", 5), ("2023-01-01", 1), ("2023-01-01", 4), ("2099-01-01", 0), ("2023-01-01", 2),
            ("2023-01-01", 3), ("2023-03-01", 7), ("2023-01-02", 0)]
    for i, (day, hour) in enumerate(days):
        _send(spark, folder, [LINE.format(i, day, hour), LINE.format("", day, hour).replace("7,", "8,", 1)], 2 * i)
        if i % 3 == 2:  # stopped and started again
            windows.replay_windows(spark, jobs.TopicSource(folder=folder, max_files_per_trigger=1), job, "t", root)
    got = windows.replay_windows(spark, jobs.TopicSource(folder=folder, max_files_per_trigger=2), job, "t", root)
    want = whole(parts(decode_readings(spark.read.parquet(folder))))
    assert _rows(got) == _rows(want.select(got.columns))


def test_a_repeated_batch_counts_once(spark):
    table = windows.WindowTable(windows.TableStore(spark, _new(spark, "store")), windows.HOURLY, "t", "0 hours")
    batch = decode_readings(messages(spark, [LINE.format(2, "2023-01-01", 1), LINE.format(2, "2023-01-01", 5)]))
    for batch_id in (0, 0, 1, 1, 0):
        table.add(batch, batch_id, "q")
    table.close()
    assert [r.readings for r in table.read().collect()] == [2, 2]


@pytest.mark.parametrize("name", ["stream_daily_average", "stream_hourly_window", "stream_sliding_24h",
                                  "stream_sensor_sessions"])
def test_odd_topic(spark, odd_dir, name):
    got = getattr(plans, name)(spark, odd_dir)
    assert_same_rows(got, duck(odd_dir).execute(getattr(R, f"{name.upper()}_SQL")).fetchall())
