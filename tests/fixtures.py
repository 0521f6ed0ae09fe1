"""Small hand-made inputs with odd rows (invented values, not real data)."""

from pyspark.sql import types as T

from airshed.schemas import DAILY_COLUMNS, MESSAGE_SCHEMA

GOLDEN_DAILY = [
    # city, county, lat, lon, pollutant, date, value
    ("Alder", "North", "40.5", "-73.5", "Benzene", "2015-01-01", "9"),
    ("Alder", "North", "40.5", "-73.5", "Benzene", "2015-01-02", "10"),
    ("Alder", "North", "40.5", "-73.5", "Benzene", "2016-01-01", "101"),
    ("Alder", "North", "40.5", "-73.5", "Lead", "2015-01-01", "2"),
    ("Birch", "South", "34.0", "-118.0", "Benzene", "2015-01-01", "5"),
    ("Birch", "South", "34.0", "-118.0", "Lead", "2016-01-01", "2"),
    (None, "South", "35.0", "-119.0", "Benzene", "2016-01-01", "8"),
    ("Birch", "South", "34.0", "-118.0", "Toluene", "2015-01-01", None),
]
GOLDEN_COLUMNS = ["city_name", "county_name", "latitude", "longitude", "parameter_name",
                  "date_local", "first_max_value"]


def golden_daily(spark):
    """The golden rows widened to all daily columns (others null)."""
    rows = []
    for r in GOLDEN_DAILY:
        d = dict.fromkeys(DAILY_COLUMNS)
        d.update(zip(GOLDEN_COLUMNS, r))
        d.update(state_code="01", county_code="001", site_num="0001", parameter_code="1",
                 poc="1", sample_duration="24 HOUR", date_of_last_change="2020-01-01")
        rows.append(tuple(d[c] for c in DAILY_COLUMNS))
    schema = T.StructType([T.StructField(c, T.StringType()) for c in DAILY_COLUMNS])
    return spark.createDataFrame(rows, schema)


# Two micro-batches of made-up readings: the fifth line is a late reading for
# midnight UTC written with a -05:00 offset.
STREAM_BATCH_1 = [
    "1,Park,pm25,10,2023-01-01T00:00:00+00:00,ug/m3,40.5,-73.5,US,Alder,False,False,agency,fixed",
    "2,Pier,pm25,20,2023-01-01T00:00:00+00:00,ug/m3,40.6,-73.6,US,Alder,False,False,agency,fixed",
    "1,Park,o3,0.5,2023-01-01T00:00:00+00:00,ppm,40.5,-73.5,US,Alder,False,False,agency,fixed",
    "1,Park,pm25,25,2023-01-01T01:00:00+00:00,ug/m3,40.5,-73.5,US,Alder,False,False,agency,fixed",
]
STREAM_BATCH_2 = [
    "3,Hill,pm25,60,2022-12-31T19:00:00-05:00,ug/m3,40.7,-73.7,US,Alder,False,False,agency,fixed",
]

# Awkward made-up lines: a header sent as data, an unquoted comma, a quoted
# comma, a bad number and a line cut after four fields.
AWKWARD_LINES = [
    "id,location,parameter,value,date,unit,lat,lon,country,city,mobile,analysis,entity,sensor",
    "4,Main St, East,pm25,7,2023-01-01T00:00:00+00:00,ug/m3,40.5,-73.5,US,Alder,False,False,agency,fixed",
    '4,"Main St, East",pm25,7,2023-01-01T00:00:00+00:00,ug/m3,40.5,-73.5,US,Alder,False,False,agency,fixed',
    "5,Dock,pm25,n/a,2023-01-01T00:00:00+00:00,ug/m3,40.5,-73.5,US,Alder,False,False,agency,fixed",
    "6,Yard,pm25,3",
]


def messages(spark, lines, partition=0, first_offset=0, broker_hour=2):
    """Topic records for ``lines`` (broker time on 2023-01-01 at ``broker_hour``)."""
    import datetime
    rows = []
    for i, line in enumerate(lines):
        key = line.split(",", 1)[0].encode()
        stamp = datetime.datetime(2023, 1, 1, broker_hour, 0, i)
        rows.append(("aq_readings", partition, first_offset + i, stamp, 0, bytearray(key),
                     bytearray(line.encode())))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
