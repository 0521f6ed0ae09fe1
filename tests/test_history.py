"""The tiered reading history, and publishing from the command line (all readings are made up)."""

import datetime

import pytest
from compare import assert_same_rows, normal_rows
from conftest import duck
from fixtures import messages

from airshed.__main__ import main
from airshed.functions.messages import decode_readings
from airshed.operators.history import READING_HISTORY_TIERS_SQL
from airshed.plans import readings as plans
from airshed.schemas import EXPORT_COLUMNS
from airshed.session import fresh_folder
from airshed.sources.store import TableStore
from airshed.sources.tables import read_messages, write_csv_zone

LINE = "{},Park,pm25,{},{}Z,ug/m3,1,1,US,Alder,False,False,agency,fixed"


def test_history_equals_sql_on_odd_rows(spark, odd_dir):
    result = duck(odd_dir).execute(READING_HISTORY_TIERS_SQL)
    columns = [column[0] for column in result.description]
    assert_same_rows(plans.reading_history_tiers(spark, odd_dir), result.fetchall(), columns)


def test_history_taken_in_pieces_equals_the_whole(spark, sf_small):
    records = read_messages(spark, sf_small)
    middle = records.selectExpr("percentile_approx(offset, 0.5)").first()[0]
    store = TableStore(spark, fresh_folder(spark, "pieces"))
    plans.update_history(store, records.where(f"offset < {middle}"))
    pieces = plans.update_history(store, records)
    before = store.read("history")
    assert normal_rows(plans.update_history(store, records).collect()) == normal_rows(pieces.collect())
    assert store.read("history").inputFiles() == before.inputFiles()  # nothing new, nothing written
    assert_same_rows(pieces, plans.reading_history_tiers(spark, sf_small).collect())


def test_readings_age_and_late_ones_join_their_tier(spark):
    store = TableStore(spark, fresh_folder(spark, "ageing"))

    def send(first, month, *lines):
        records = messages(spark, [LINE.format(*line) for line in lines], first_offset=first)
        shifted = records.selectExpr("* EXCEPT (timestamp)", f"add_months(timestamp, {month}) + INTERVAL 2 HOURS AS timestamp")
        return {(row.tier, row.start.astimezone(datetime.timezone.utc).isoformat()[:16], row.readings, row.mean_value)
                for row in plans.update_history(store, shifted.select(records.columns)).collect()}

    assert send(0, 0, ("1", 4, "2022-12-31T10:10:00"), ("1", 8, "2022-12-31T10:50:00"), ("1", -999, "2022-12-31T10:55:00")) == {
        ("reading", "2022-12-31T10:10", 1, 4.0), ("reading", "2022-12-31T10:50", 1, 8.0)}
    assert send(3, 2, ("1", 6, "2022-12-31T10:20:00")) == {("hour", "2022-12-31T10:00", 3, 6.0)}
    assert send(4, 5, ("1", 10, "2022-12-31T23:00:00")) == {("day", "2022-12-31T00:00", 4, 7.0)}


def test_an_export_file_is_published_from_the_command_line(spark):
    root = fresh_folder(spark, "publish")
    rows = [("1", "Main St, East", "pm25", str(i), f"2023-01-0{i}T00:00:00Z", *"uabcdefgh") for i in range(1, 4)]
    export = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in EXPORT_COLUMNS))
    write_csv_zone(export.select(EXPORT_COLUMNS[::-1]), f"{root}/export")
    main(["publish", "--export", f"{root}/export", "--folder", f"{root}/topic"])
    sent = decode_readings(spark.read.parquet(f"{root}/topic"))
    assert {(row.pollutant_location, row.pollutant_value) for row in sent.collect()} == {("Main St, East", float(i)) for i in (1, 2, 3)}
    with pytest.raises(SystemExit):
        main(["publish", "--export", f"{root}/export"])
