import datetime

from fixtures import AWKWARD_LINES, STREAM_BATCH_1, messages
from pyspark.sql import functions as F

from airshed.functions.messages import decode_readings, encode_line
from airshed.functions.values import event_time, measure, valid_day
from airshed.schemas import EXPORT_COLUMNS


def test_awkward_lines(spark):
    rows = decode_readings(messages(spark, AWKWARD_LINES)).orderBy("offset").collect()
    got = [(r["pollutant_value"], r["pollutant_date"], r["corrupt"]) for r in rows]
    midnight = datetime.datetime(2023, 1, 1)
    assert got == [(None, None, True), (None, None, True), (7.0, midnight, False),
                   (None, midnight, True), (3.0, None, True)]
    assert rows[2]["pollutant_location"] == "Main St, East"


def test_typed_fields(spark):
    row = decode_readings(messages(spark, STREAM_BATCH_1[:1])).first()
    assert row["pollutant_location_id"] == "1" and row["pollutant_parameter"] == "pm25"
    assert row["pollutant_coordinates_latitude"] == 40.5
    assert row["pollutant_is_mobile"] is False and row["corrupt"] is False


def test_event_time_forms(spark):
    texts = ["2023-01-01T00:00:00+00:00", "2023-01-01T00:00:00Z", "2023-01-01 00:00:00",
             "2022-12-31T19:00:00-05:00", "2023-02-30T00:00:00Z", "2023-01-01T00:00:00.5Z",
             "01/01/2023", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(event_time("t")).collect()]
    midnight = datetime.datetime(2023, 1, 1)
    assert got == [midnight, midnight, midnight, midnight, None, None, None, None]


def test_measure_and_day(spark):
    texts = [" 5 ", "1e3", "NaN", "n/a", "-999", "", None, "1.", ".5", "+2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(measure("t")).collect()]
    assert got[0] == 5.0 and got[1] == 1000.0 and got[2] != got[2]
    assert got[3:] == [None, -999.0, None, None, 1.0, 0.5, 2.0]
    days = ["2023-01-31", "2023-02-30", "2023/01/01", "20230101", None]
    df = spark.createDataFrame([(t,) for t in days], "t string")
    assert [r[0] for r in df.select(valid_day("t")).collect()] == [
        datetime.date(2023, 1, 31), None, None, None, None]


def test_encode_then_decode_round_trip(spark, data_dir):
    export = spark.read.parquet(f"{data_dir}/odd/sensor_export.parquet")
    lines = export.select(*EXPORT_COLUMNS, encode_line().alias("line_text"),
                          F.monotonically_increasing_id().alias("offset"))
    records = lines.select(F.lit(0).alias("partition"), "offset",
                           F.current_timestamp().alias("timestamp"),
                           F.encode("line_text", "UTF-8").alias("value"))
    decoded = decode_readings(records)
    joined = lines.join(decoded, ["offset"])
    text_pairs = [("location_id", "pollutant_location_id"), ("location", "pollutant_location"),
                  ("parameter", "pollutant_parameter"), ("unit", "pollutant_unit"),
                  ("country", "pollutant_country"), ("city", "pollutant_city"),
                  ("entity", "pollutant_entity"), ("sensor_type", "pollutant_sensor_type")]
    bad = F.lit(False)
    for raw, typed in text_pairs:
        bad = bad | ~F.nullif(F.col(raw), F.lit("")).eqNullSafe(F.col(typed))
    assert joined.count() == export.count()
    assert joined.where(bad).count() == 0
