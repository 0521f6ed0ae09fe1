"""Decoding reading messages (CSV lines) and encoding rows as messages.

Lines are split with a regular expression that keeps commas inside quoted
fields, so decoding stays a JVM-side expression with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.values import event_time, flag, strict_number
from airshed.schemas import EXPORT_COLUMNS, READING_FIELDS, READING_NAMES

# A comma and the field behind it.  A double quote encloses a field only where it opens it;
# anywhere else, as in 5" for inches, it is an ordinary character.
FIELD = r',("[^"]*(?:""[^"]*)*"|[^,]*)'
FIELD_COUNT = len(READING_FIELDS)

# Positions (0-based) of the typed fields and how each is typed.
_NUMBER_FIELDS = {3, 6, 7}
_TIME_FIELDS = {4}
_FLAG_FIELDS = {10, 11}


def _unquote(field: Column) -> Column:
    """Drop the enclosing quotes of a quoted field and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def split_fields(line: Column) -> Column:
    """The comma-separated fields of a line; commas in a quoted field do not
    split.  Lines without quotes (nearly all) take a plain split."""
    return F.when(line.contains('"'), F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))) \
        .otherwise(F.split(line, ",", -1))


def _typed(position: int, text: Column) -> tuple[Column, Column]:
    """The typed value of one field and whether non-empty text failed to type."""
    if position in _NUMBER_FIELDS:
        value = strict_number(text)
    elif position in _TIME_FIELDS:
        value = event_time(text)
    elif position in _FLAG_FIELDS:
        value = flag(text)
    else:
        return text, F.lit(False)
    return value, text.isNotNull() & value.isNull()


def decode_columns(line: Column) -> tuple[list[Column], Column]:
    """The 14 typed reading columns of a CSV line and its corrupt flag.

    Missing fields are null, fields beyond 14 are ignored, empty fields are
    null, text is kept as is.  The line is corrupt when it does not have
    exactly 14 fields or a non-empty typed field fails to parse.
    """
    return _typed_fields(split_fields(line))


def _typed_fields(parts: Column) -> tuple[list[Column], Column]:
    columns, failures = [], []
    for position, (name, _) in enumerate(READING_FIELDS):
        raw = _unquote(F.get(parts, position))
        text = F.when(raw != "", raw)
        value, failed = _typed(position, text)
        columns.append(value.alias(name))
        failures.append(failed)
    corrupt = F.coalesce(F.size(parts) != FIELD_COUNT, F.lit(True))
    for failed in failures:
        corrupt = corrupt | failed
    return columns, F.coalesce(corrupt, F.lit(True))


def decode_readings(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode topic records into typed readings.

    Works on batch and streaming frames alike.  Keeps ``keep`` columns of the
    record (by default partition, offset and the broker timestamp), adds
    ``line`` (the value as UTF-8), the 14 reading fields and ``corrupt``.

    Decoding runs as four projections (split, field texts, typed fields,
    corrupt flag) so each step is computed once per record and later steps
    read its result instead of repeating it.
    """
    keep = ["partition", "offset", "timestamp"] if keep is None else keep
    lines = messages.select(*keep, F.col("value").cast("string").alias("line"))
    split = lines.select(*keep, "line", split_fields(F.col("line")).alias("_parts"))
    texts = split.select(*keep, "line", F.size("_parts").alias("_n"), *[
        F.nullif(_unquote(F.get(F.col("_parts"), i)), F.lit("")).alias(f"_t{i}")
        for i in range(FIELD_COUNT)])
    typed_cols, failed = [], []
    for position, (name, _) in enumerate(READING_FIELDS):
        value, bad = _typed(position, F.col(f"_t{position}"))
        typed_cols.append(value.alias(name))
        if position in _NUMBER_FIELDS | _TIME_FIELDS | _FLAG_FIELDS:
            failed.append(position)
    typed = texts.select(*keep, "line", "_n", *[f"_t{i}" for i in failed], *typed_cols)
    corrupt = F.col("_n") != FIELD_COUNT
    for position in failed:
        name = READING_FIELDS[position][0]
        corrupt = corrupt | (F.col(f"_t{position}").isNotNull() & F.col(name).isNull())
    return typed.select(*keep, "line", *READING_NAMES,
                        F.coalesce(corrupt, F.lit(True)).alias("corrupt"))


def repair_readings(corrupt: DataFrame, keep: list[str]) -> DataFrame:
    """Read corrupt lines again, as if only the location's name held unquoted commas.

    ``corrupt`` has the text in ``line``.  Of a line with more than 14 fields,
    the first and the last 12 are taken as they are, and those between, commas
    included, are the location.  ``repaired`` tells whether every typed field
    then parses; the fields of other lines are null.
    """
    parts, size = F.col("_parts"), F.size("_parts")
    whole = F.array_join(F.slice(parts, 2, size - (FIELD_COUNT - 1)), ",")
    joined = F.concat(F.slice(parts, 1, 1), F.array(whole), F.slice(parts, size - (FIELD_COUNT - 3), FIELD_COUNT - 2))
    long = corrupt.select(*keep, split_fields(F.col("line")).alias("_parts")).select(
        *keep, F.when(size > FIELD_COUNT, joined).alias("_parts"))
    texts = long.select(*keep, *(F.nullif(F.get("_parts", F.lit(i)) if i == 1 else _unquote(F.get("_parts", F.lit(i))),
                                          F.lit("")).alias(f"_t{i}") for i in range(FIELD_COUNT)),
                        F.col("_parts").isNotNull().alias("_long"))
    fields, parsed = [], F.col("_long")
    for position, (name, _) in enumerate(READING_FIELDS):
        value, failed = _typed(position, F.col(f"_t{position}"))
        fields.append((name, value))
        parsed = parsed & ~F.coalesce(failed, F.lit(False))
    typed = texts.select(*keep, parsed.alias("repaired"), *(value.alias(name) for name, value in fields))
    return typed.select(*keep, "repaired", *(F.when(F.col("repaired"), F.col(name)).alias(name) for name in READING_NAMES))


def csv_field(c: Column | str) -> Column:
    """A field as CSV text: enclosed in double quotes, inner quotes doubled,
    only when it holds a comma, a double quote or a line break."""
    c = F.col(c) if isinstance(c, str) else c
    needs_quotes = c.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(F.coalesce(c, F.lit("")))


def encode_line(columns: list[str] | None = None) -> Column:
    """The export fields joined into one CSV line, nothing trimmed or altered."""
    columns = EXPORT_COLUMNS if columns is None else columns
    return F.concat_ws(",", *[csv_field(c) for c in columns])


def _field_sql(i: int) -> str:
    raw = f"p[{i + 1}]"
    unquoted = (f"(CASE WHEN length({raw}) >= 2 AND starts_with({raw}, '\"') "
                f"AND ends_with({raw}, '\"') "
                f"THEN replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"') ELSE {raw} END)")
    return f"nullif({unquoted}, '')"


_DECIMAL_SQL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _number_sql(t: str) -> str:
    value = f"(CASE WHEN regexp_full_match({t}, '{_DECIMAL_SQL}') THEN TRY_CAST({t} AS DOUBLE) END)"
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def event_time_sql(t: str) -> str:
    """DuckDB: an event-time text as a naive UTC timestamp (see event_time)."""
    zoned = (f"replace(replace(CASE WHEN regexp_matches({t}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') "
             f"THEN {t} ELSE {t} || 'Z' END, ' ', 'T'), 'Z', '+00:00')")
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ]"
            f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(Z|[+-][0-9]{{2}}:[0-9]{{2}})?') "
            f"THEN CAST(timezone('UTC', try_strptime({zoned}, '%Y-%m-%dT%H:%M:%S%z')) "
            f"AS TIMESTAMP) END)")


def _flag_sql(t: str) -> str:
    return f"(CASE lower({t}) WHEN 'true' THEN true WHEN 'false' THEN false END)"


def _decoded_sql() -> str:
    texts = ", ".join(f"{_field_sql(i)} AS t{i}" for i in range(FIELD_COUNT))
    typed = []
    for i, (name, _) in enumerate(READING_FIELDS):
        if i in _NUMBER_FIELDS:
            typed.append(f"{_number_sql(f't{i}')} AS {name}")
        elif i in _TIME_FIELDS:
            typed.append(f"{event_time_sql(f't{i}')} AS {name}")
        elif i in _FLAG_FIELDS:
            typed.append(f"{_flag_sql(f't{i}')} AS {name}")
        else:
            typed.append(f"t{i} AS {name}")
    checks = " OR ".join(f"(t{i} IS NOT NULL AND {READING_FIELDS[i][0]} IS NULL)"
                         for i in sorted(_NUMBER_FIELDS | _TIME_FIELDS | _FLAG_FIELDS))
    return f"""(SELECT "partition", "offset", "timestamp", line, {', '.join(READING_NAMES)},
    n <> {FIELD_COUNT} OR {checks} AS corrupt
  FROM (SELECT *, {', '.join(typed)}
        FROM (SELECT *, len(p) AS n, {texts}
              FROM (SELECT "partition", "offset",
                      CAST(timezone('UTC', "timestamp") AS TIMESTAMP) AS "timestamp",
                      decode(value) AS line,
                      regexp_extract_all(decode(value), '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS p
                    FROM reading_messages))))"""


# DuckDB: reading_messages decoded by the same rules as decode_readings.
DECODED_READINGS_SQL = _decoded_sql()

DECODE_READINGS_SQL = f"""
SELECT "partition", "offset", line, {', '.join(READING_NAMES)}, corrupt
FROM {DECODED_READINGS_SQL}
"""
