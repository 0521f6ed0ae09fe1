"""Column expressions that type the text fields of daily rows and readings.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; malformed text becomes null instead of failing the job,
whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, optionally signed, optionally with an exponent.
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# The same, allowing spaces or tabs at either end.
PADDED_DECIMAL = rf"^[ \t]*{DECIMAL_PATTERN}[ \t]*$"
EXACT_DECIMAL = rf"^{DECIMAL_PATTERN}$"
# A calendar day written exactly as YYYY-MM-DD.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# An event time: day, 'T' or a space, time, then optionally 'Z' or an offset.
EVENT_TIME_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}:[0-9]{2})?$")

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove spaces and tabs at both ends."""
    return F.regexp_replace(_col(c), r"^[ \t]+|[ \t]+$", "")


def measure(c: Column | str) -> Column:
    """Numeric text as a double: blanks at either end ignored, exponent form
    allowed, 'NaN' read as NaN; anything else that is not a number is null.
    """
    c = _col(c)  # a cast ignores blanks itself, so only text with NaN in it is stripped
    return (F.when(c.rlike(PADDED_DECIMAL), c.try_cast("double"))
            .when(c.contains("NaN"), F.when(strip_blanks(c) == "NaN", F.lit(float("nan")))))


def finite(x: Column) -> Column:
    """``x`` when it is a finite number, else null."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def finite_measure(c: Column | str) -> Column:
    """Numeric text as a finite double; NaN, infinities and bad text are null."""
    return finite(measure(c))


def strict_number(c: Column | str) -> Column:
    """Text that is exactly a decimal number (no blanks) as a double, else null."""
    c = _col(c)
    return finite(F.when(c.rlike(EXACT_DECIMAL), c.try_cast("double")))


def valid_day(c: Column | str) -> Column:
    """A date when the text is exactly YYYY-MM-DD and names a real day."""
    c = _col(c)
    return F.when(c.rlike(DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def year_text(c: Column | str) -> Column:
    """The text before the first '-', the whole text without one, null for null."""
    return F.split(_col(c), "-", 2).getItem(0)


def event_time(c: Column | str) -> Column:
    """An event-time text as a UTC instant.

    Accepts ``YYYY-MM-DDTHH:MM:SS`` or a space for ``T``, optionally ending in
    ``Z`` or ``+HH:MM``/``-HH:MM``; text without a zone is taken as UTC
    whatever the session time zone.
    """
    c = _col(c)
    t_form = F.translate(c, " ", "T")
    zoned = F.when(c.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})$"), t_form) \
        .otherwise(F.concat(t_form, F.lit("Z")))
    return F.when(c.rlike(EVENT_TIME_PATTERN),
                  F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))


def flag(c: Column | str) -> Column:
    """'true' or 'false' in any letter case as a boolean, else null."""
    low = F.lower(_col(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The whole UTC hour an instant falls in."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(SECONDS_PER_HOUR)))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour of day, 0-23."""
    return (F.pmod(F.unix_seconds(_col(ts)), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")
