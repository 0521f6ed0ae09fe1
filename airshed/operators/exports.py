"""The sensor export file: checks before publishing, send order, messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.messages import encode_line
from airshed.functions.values import event_time, flag, strict_number
from airshed.operators.readings import MISSING_VALUE
from airshed.operators.running import running_aggregates
from airshed.schemas import EXPORT_COLUMNS
from airshed.sources.tables import write_checked


def _empty_null(c: str):
    return F.when(F.col(c) != "", F.col(c))


def export_location_summary(export: DataFrame) -> DataFrame:
    """Per location id and pollutant: rows, valid values (finite numbers
    other than -999), their min, max and mean, and the event-time span."""
    value = strict_number("value")
    valid = F.when(value != MISSING_VALUE, value)
    t = event_time("date")
    return export.groupBy("location_id", "parameter").agg(
        F.count(F.lit(1)).alias("rows"), F.count(valid).alias("valid_values"),
        F.min(valid).alias("min_value"), F.max(valid).alias("max_value"),
        F.avg(valid).alias("mean_value"), F.min(t).alias("first_time"),
        F.max(t).alias("last_time"))


_EVENT_TIME_SQL = r"""(CASE WHEN regexp_full_match(date,
    '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?')
  THEN CAST(timezone('UTC', try_strptime(replace(replace(CASE WHEN regexp_matches(date,
    '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN date ELSE date || 'Z' END, ' ', 'T'), 'Z', '+00:00'),
    '%Y-%m-%dT%H:%M:%S%z')) AS TIMESTAMP) END)"""
_VALID_SQL = (r"(CASE WHEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
              r"([eE][+-]?[0-9]+)?') AND TRY_CAST(value AS DOUBLE) <> -999 "
              r"THEN TRY_CAST(value AS DOUBLE) END)")

EXPORT_LOCATION_SUMMARY_SQL = f"""
SELECT location_id, parameter, count(*) AS rows, count(v) AS valid_values, min(v) AS min_value,
       max(v) AS max_value, avg(v) AS mean_value, min(t) AS first_time, max(t) AS last_time
FROM (SELECT location_id, parameter, {_VALID_SQL} AS v, {_EVENT_TIME_SQL} AS t
      FROM sensor_export)
GROUP BY location_id, parameter
"""


def export_validate(export: DataFrame) -> DataFrame:
    """Type every export row the way a reading message decodes, and give the
    first reason it would decode badly: 'empty_id', 'bad_value', 'bad_date'
    or 'bad_flag' (null for a good row)."""
    return _checked_export(export).drop("original")


def validate_export_to_tables(export: DataFrame, folder: str) -> DataFrame:
    """Write the rows that will decode well for publishing and the others, with their
    reason and original text, to a quarantine; returns every row as read back from both."""
    checked = _checked_export(export)
    return write_checked(checked.withColumn("valid", F.col("reason").isNull()), folder)


def _checked_export(export: DataFrame) -> DataFrame:
    """Typed export rows; ``original`` holds the text of the rejected ones."""
    texts = {c: _empty_null(c) for c in ("value", "date", "latitude", "longitude",
                                          "is_mobile", "is_analysis")}
    value, when = strict_number(texts["value"]), event_time(texts["date"])
    mobile, analysis = flag(texts["is_mobile"]), flag(texts["is_analysis"])

    def bad(text, typed):
        return text.isNotNull() & typed.isNull()

    reason = (F.when(F.coalesce(F.col("location_id"), F.lit("")) == "", "empty_id")
              .when(bad(texts["value"], value), "bad_value")
              .when(bad(texts["date"], when), "bad_date")
              .when(bad(texts["is_mobile"], mobile) | bad(texts["is_analysis"], analysis),
                    "bad_flag"))
    return export.select(
        "location_id", "location", "parameter", value.alias("value"),
        when.alias("event_time"), "unit",
        strict_number(texts["latitude"]).alias("latitude"),
        strict_number(texts["longitude"]).alias("longitude"),
        mobile.alias("is_mobile"), analysis.alias("is_analysis"), reason.alias("reason"),
        F.when(reason.isNotNull(), F.struct(*export.columns)).alias("original"))


def _typed_sql(col: str) -> str:
    text = f"nullif({col}, '')"
    return (f"(CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)"
            f"([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST({text} AS DOUBLE)) "
            f"THEN TRY_CAST({text} AS DOUBLE) END)")


def _flag_text_sql(col: str) -> str:
    return f"(CASE lower({col}) WHEN 'true' THEN true WHEN 'false' THEN false END)"


EXPORT_VALIDATE_SQL = f"""
SELECT location_id, location, parameter, v AS value, t AS event_time, unit,
       {_typed_sql('latitude')} AS latitude, {_typed_sql('longitude')} AS longitude,
       m AS is_mobile, a AS is_analysis,
       CASE WHEN coalesce(location_id, '') = '' THEN 'empty_id'
            WHEN nullif(value, '') IS NOT NULL AND v IS NULL THEN 'bad_value'
            WHEN nullif(date, '') IS NOT NULL AND t IS NULL THEN 'bad_date'
            WHEN (nullif(is_mobile, '') IS NOT NULL AND m IS NULL)
              OR (nullif(is_analysis, '') IS NOT NULL AND a IS NULL) THEN 'bad_flag' END AS reason
FROM (SELECT *, {_typed_sql('value')} AS v,
        {_EVENT_TIME_SQL.replace('date', "nullif(date, '')")} AS t,
        {_flag_text_sql("nullif(is_mobile, '')")} AS m,
        {_flag_text_sql("nullif(is_analysis, '')")} AS a
      FROM sensor_export)
"""


def publish_order(export: DataFrame) -> DataFrame:
    """Each export row's 1-based place in send order: location id as text
    (so '10' precedes '9'), then date, parameter and value text, then the
    remaining fields.

    The order is global, so positions come from range-partitioned prefix
    counts (:func:`running_aggregates`) rather than a single-task window.
    """
    order = [F.asc_nulls_first(c) for c in ["location_id", "date", "parameter", "value"]
             + [c for c in EXPORT_COLUMNS if c not in ("location_id", "date", "parameter",
                                                        "value")]]
    positioned = running_aggregates(export, [], order)
    return positioned.select("location_id", "date", "parameter", "value", "position")


PUBLISH_ORDER_SQL = """
SELECT location_id, date, parameter, value,
  row_number() OVER (ORDER BY location_id COLLATE "binary", date COLLATE "binary",
    parameter COLLATE "binary", value COLLATE "binary", location COLLATE "binary",
    unit COLLATE "binary", latitude COLLATE "binary", longitude COLLATE "binary",
    country COLLATE "binary", city COLLATE "binary", is_mobile COLLATE "binary",
    is_analysis COLLATE "binary", entity COLLATE "binary", sensor_type COLLATE "binary")
    AS position
FROM sensor_export
"""


def publish_messages(export: DataFrame, topic: str = "aq_readings") -> DataFrame:
    """Export rows as topic records, one per row.

    ``key`` is the location id and ``value`` the 14 fields as one CSV line
    (quoted only where a field holds a comma, quote or line break; nothing
    trimmed).  Rows are partitioned by location and sorted by date, then value
    text, so a writer that sends each Spark partition in order keeps each
    location's order.  ``partition`` and ``offset`` are the place in that
    layout; a broker assigns its own.
    """
    messages = export.select(
        F.col("location_id").alias("_id"), F.col("date").alias("_date"),
        F.col("value").alias("_value"),
        F.encode(F.col("location_id"), "UTF-8").alias("key"),
        F.encode(encode_line(), "UTF-8").alias("value"))
    ordered = messages.repartition("_id").sortWithinPartitions("_id", "_date", "_value")
    place = F.monotonically_increasing_id()  # the row's number is in the low 33 bits
    return ordered.select(
        F.lit(topic).alias("topic"), F.spark_partition_id().alias("partition"),
        place.bitwiseAND(F.lit((1 << 33) - 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestamp_type"), "key", "value")


def _csv_field_sql(col: str) -> str:
    return (f"(CASE WHEN regexp_matches({col}, '[,\"\\r\\n]') "
            f"THEN '\"' || replace({col}, '\"', '\"\"') || '\"' ELSE coalesce({col}, '') END)")


PUBLISH_READINGS_SQL = f"""
SELECT location_id AS key, {" || ',' || ".join(_csv_field_sql(c) for c in EXPORT_COLUMNS)} AS value
FROM sensor_export
"""
