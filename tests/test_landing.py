"""Files and topics as they really arrive: line breaks, stray quotes, restarts (all texts are made up)."""

import csv
import datetime
import uuid

from fixtures import messages
from pyspark.sql import functions as F

from airshed.functions.messages import decode_readings
from airshed.operators import curate, exports
from airshed.plans import readings as plans
from airshed.plans.stream import peaks_and_counts, run_export_reports
from airshed.schemas import DAILY_COLUMNS, DAILY_SCHEMA, EXPORT_COLUMNS, READING_NAMES
from airshed.session import fresh_folder, work_root
from airshed.sources.store import TableStore
from airshed.sources.tables import write_csv_zone
from airshed.streaming import jobs

TEXTS = ["a\nb", "a\r\nb", "\n", 'say "hi", then\nleave', '"', "", None, " padded ", "é,\rö", "plain", "plain"]
GOOD = '{},{},pm25,{},2023-03-0{}T00:00:00Z,ug/m3,1,1,US,Alder,False,False,agency,fixed'


def _daily(spark):
    rows = [tuple(text if i % 3 else str(i) for i in range(len(DAILY_COLUMNS))) for text in TEXTS]
    return spark.createDataFrame(rows, DAILY_SCHEMA)


def _same(got, want):
    assert got.count() == want.count()
    assert got.select(want.columns).exceptAll(want).count() == 0


def test_every_text_survives_the_zones(spark):
    daily, root = _daily(spark), fresh_folder(spark, "zones")
    write_csv_zone(daily.coalesce(1), f"{root}/landing")
    _same(curate.raw_ingest(spark, f"{root}/landing", f"{root}/raw"), daily)
    _same(curate.curate_daily(spark, f"{root}/raw", f"{root}/processed"), curate.curate_columns(daily))


def test_a_delivery_replaces_only_its_own_rows(spark):
    daily, root = _daily(spark), fresh_folder(spark, "deliveries")
    store = TableStore(spark, f"{root}/store")
    write_csv_zone(daily, f"{root}/a")
    write_csv_zone(daily.select(DAILY_COLUMNS[::-1]).drop("aqi").limit(4), f"{root}/b")
    for delivery in ("a", "b", "a", "b"):
        curate.land_delivery(spark, f"{root}/{delivery}", delivery, store)
    landed = curate.read_deliveries(store)
    assert landed.columns == [*DAILY_COLUMNS, "delivery"]
    _same(landed.where("delivery = 'a'").drop("delivery"), daily)
    assert landed.where("delivery = 'b' AND aqi IS NULL").count() == 4


def test_a_quote_inside_a_field_is_an_ordinary_character(spark):
    names = ['Site 5" north', '"Main St, East"', '"5"" pipe, West"', 'a "b" c', '"open', ""]
    rows = decode_readings(messages(spark, [GOOD.format(i, name, 7, 1) for i, name in enumerate(names)]))
    got = [(r.pollutant_location, r.corrupt) for r in rows.orderBy("offset").collect()]
    assert got == [('Site 5" north', False), ("Main St, East", False), ('5" pipe, West', False), ('a "b" c', False),
                   ('"open', False), (None, False)]


def test_readings_are_repaired_once(spark):
    lines = [GOOD.format(1, "Dock", 3, 1), GOOD.format(2, "Main St, East, back", 7, 1), GOOD.format(3, "A, B", "n/a", 1),
             "id,location,parameter", GOOD.format(4, " x ,", 5, 2), ""]
    folder, root = fresh_folder(spark, "topic"), fresh_folder(spark, "landing")
    messages(spark, lines).write.parquet(folder)
    store, query = plans.land_readings(spark, jobs.TopicSource(folder=folder), root)
    query.awaitTermination()
    for _ in range(2):
        plans.repair_quarantine(store)
        names = {r.offset: r.pollutant_location for r in store.read("readings").collect()}
        assert names == {0: "Dock", 1: "Main St, East, back", 4: " x ,"} and store.read("readings").count() == 3
        assert sorted(r.offset for r in store.read("quarantine").collect()) == [2, 3, 5]


def test_replay_starts_at_a_time_and_resumes_from_its_progress(spark):
    folder, root = fresh_folder(spark, "topic"), fresh_folder(spark, "replay")
    for partition in (0, 1):  # broker times 02:00:00 to 02:00:03; the third record of partition 0 came out of order
        messages(spark, [GOOD.format(i, "Dock", i, 1) for i in range(4)], partition=partition,
                 broker_hour=2 - partition).write.mode("append").parquet(folder)
    start = datetime.datetime(2023, 1, 1, 2, 0, 2, tzinfo=datetime.timezone.utc)

    def run(at=start, into=root):
        store, query = plans.replay_from(spark, jobs.TopicSource(folder=folder, max_files_per_trigger=1), into, at)
        query.awaitTermination()
        return sorted((r.partition, r.offset) for r in store.read("readings").collect()) if store.exists("readings") else []

    assert run() == [(0, 2), (0, 3)]
    messages(spark, [GOOD.format(9, "Dock", 9, 1)], first_offset=4, broker_hour=1).write.mode("append").parquet(folder)
    assert run() == run("latest") == [(0, 2), (0, 3), (0, 4)]  # the saved start and progress count
    assert run({1: 3}, fresh_folder(spark, "replay")) == [(1, 3)]
    assert run("latest", fresh_folder(spark, "replay")) == []


def test_health_counts_late_rows(spark):
    folder = fresh_folder(spark, "topic")
    for day in (5, 5, 1):
        messages(spark, [GOOD.format(1, "Dock", 2, day)]).coalesce(1).write.mode("append").parquet(folder)
    source = jobs.TopicSource(folder=folder, max_files_per_trigger=1)
    original, plans._source = plans._source, lambda *_: source
    try:
        rows = plans.stream_watermark_health(spark, folder).orderBy("batch_id").collect()
    finally:
        plans._source = original
    assert [r.batch_id for r in rows] == list(range(len(rows))) and sum(r.input_rows for r in rows) == 3
    assert sum(r.late_rows for r in rows) == 1 and rows[-1].watermark.day == 4


def test_export_file_is_published_once(spark, tmp_path):
    path, root = tmp_path / "export.csv", f"{work_root(spark)}/export-{uuid.uuid4().hex[:8]}"
    columns = EXPORT_COLUMNS[::-1]
    rows = [dict(zip(EXPORT_COLUMNS, next(csv.reader([GOOD.format(i, '"Dock, 5"', i, 1 + i % 2)])))) for i in range(5)]
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns)
        writer.writeheader()
        writer.writerows(rows)
    for _ in range(2):
        got = peaks_and_counts(run_export_reports(spark, str(path), root))
        assert sorted((r.pollutant_date.day, r.concentration, r.aqi_count) for r in got.collect()) == [(1, 4, 3), (2, 3, 2)]
    assert len(READING_NAMES) == len(exports.EXPORT_COLUMNS)


def _topic_in_files(spark):
    """A folder of tables whose topic is a folder of two files: three made-up readings, one with a comma in its location."""
    folder = fresh_folder(spark, "tables")
    records = messages(spark, [GOOD.format(1, "Park", 5, 1), GOOD.format(2, "Main St, East", 6, 2), GOOD.format(3, "Pier", 7, 3)])
    records.repartition(2).write.parquet(f"{folder}/reading_messages.parquet")
    return folder


def _empty_topic(spark):
    folder = fresh_folder(spark, "tables")
    messages(spark, [GOOD.format(1, "Park", 5, 1)]).limit(0).write.parquet(f"{folder}/reading_messages.parquet")
    return folder


def test_a_topic_recorded_in_several_files_lands_whole(spark):
    landed = plans.readings_landing(spark, _topic_in_files(spark))
    assert sorted((r.offset, r.pollutant_location) for r in landed.collect()) == [(0, "Park"), (2, "Pier")]
    empty = plans.readings_landing(spark, _empty_topic(spark))
    assert empty.count() == 0 and empty.schema == landed.schema


def test_readings_of_a_topic_in_several_files_are_repaired(spark):
    got = plans.readings_repair(spark, _topic_in_files(spark)).collect()
    assert [(r.offset, r.repaired, r.pollutant_location) for r in got] == [(1, True, "Main St, East")]
    assert plans.readings_repair(spark, _empty_topic(spark)).count() == 0


def test_each_corrupt_record_comes_back_once_where_places_repeat(spark):
    """Made-up records of three topics, whose partitions and offsets are the same."""
    folder = fresh_folder(spark, "tables")
    for topic, second in (("a", "Main St, East"), ("b", "Pier"), ("c", "Dock, West")):
        records = messages(spark, ["cut,line", GOOD.format(2, second, 6, 2)]).withColumn("topic", F.lit(topic))
        records.write.mode("append").parquet(f"{folder}/reading_messages.parquet")
    got = [(r.offset, r.repaired, r.pollutant_location) for r in plans.readings_repair(spark, folder).collect()]
    assert sorted(got, key=str) == [(0, False, None)] * 3 + [(1, True, "Dock, West"), (1, True, "Main St, East")]


def test_running_reports_take_in_a_topic_in_several_files(spark):
    tables = ["stream_average", "stream_peak", "stream_reading_count"]
    got = plans.stream_reports(spark, _topic_in_files(spark)).collect()
    assert sorted((r.table_name, r.row_count) for r in got) == [(name, 3) for name in tables]  # the reading with a comma has no time
    assert sorted(map(tuple, plans.stream_reports(spark, _empty_topic(spark)).collect())) == [(name, 0) for name in tables]
