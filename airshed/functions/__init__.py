"""Scalar column expressions: typing text fields and coding messages."""

from airshed.functions.messages import decode_columns, decode_readings, encode_line
from airshed.functions.values import (
    event_time, finite_measure, measure, strict_number, utc_day, utc_hour_start, valid_day,
    year_text,
)

__all__ = [
    "decode_columns", "decode_readings", "encode_line", "event_time", "finite_measure",
    "measure", "strict_number", "utc_day", "utc_hour_start", "valid_day", "year_text",
]
