"""Column layouts of the daily summary, the curated zone and the reading messages."""

from __future__ import annotations

from pyspark.sql import types as T

# The daily summary landing file: 29 text columns in file order.
DAILY_COLUMNS = [
    "state_code", "county_code", "site_num", "parameter_code", "poc",
    "latitude", "longitude", "datum", "parameter_name", "sample_duration",
    "pollutant_standard", "date_local", "units_of_measure", "event_type",
    "observation_count", "observation_percent", "arithmetic_mean",
    "first_max_value", "first_max_hour", "aqi", "method_code", "method_name",
    "local_site_name", "address", "state_name", "county_name", "city_name",
    "cbsa_name", "date_of_last_change",
]

DAILY_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in DAILY_COLUMNS])

# Columns the curated (processed) zone leaves out: three that are mostly
# null and six that no report uses.
CURATION_DROPPED = [
    "pollutant_standard", "aqi", "event_type",
    "datum", "poc", "sample_duration", "first_max_hour", "method_code", "method_name",
]

# Natural key of a daily measurement.
NATURAL_KEY = [
    "state_code", "county_code", "site_num", "parameter_code", "poc",
    "sample_duration", "date_local",
]

SITE_KEY = ["state_code", "county_code", "site_num"]
SERIES_KEY = SITE_KEY + ["parameter_code"]

# The export file a producer publishes: 14 text fields in message order.
EXPORT_COLUMNS = [
    "location_id", "location", "parameter", "value", "date", "unit",
    "latitude", "longitude", "country", "city", "is_mobile", "is_analysis",
    "entity", "sensor_type",
]

# The 14 positional fields of a reading message and their types.
READING_FIELDS = [
    ("pollutant_location_id", T.StringType()),
    ("pollutant_location", T.StringType()),
    ("pollutant_parameter", T.StringType()),
    ("pollutant_value", T.DoubleType()),
    ("pollutant_date", T.TimestampType()),
    ("pollutant_unit", T.StringType()),
    ("pollutant_coordinates_latitude", T.DoubleType()),
    ("pollutant_coordinate_longitude", T.DoubleType()),
    ("pollutant_country", T.StringType()),
    ("pollutant_city", T.StringType()),
    ("pollutant_is_mobile", T.BooleanType()),
    ("pollutant_is_analysis", T.BooleanType()),
    ("pollutant_entity", T.StringType()),
    ("pollutant_sensor_type", T.StringType()),
]
READING_NAMES = [name for name, _ in READING_FIELDS]

# Records of the reading topic, as a message source yields them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestamp_type", T.IntegerType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])
