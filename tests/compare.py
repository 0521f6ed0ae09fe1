"""Comparing a Spark result with rows from DuckDB as multisets."""

import datetime
import math


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        if value == 0:
            return 0.0
        return float(f"{value:.9g}")
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bytes | bytearray):
        return bytes(value)
    return value


def _key(row):
    return tuple((v is None, repr(type(v)), v if not isinstance(v, tuple) else repr(v)) for v in row)


def normal_rows(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same_rows(spark_df, duck_rows, columns=None):
    got = spark_df.collect()
    if columns is not None:
        assert list(spark_df.columns) == list(columns), spark_df.columns
    got_n, want_n = normal_rows(got), normal_rows(duck_rows)
    assert len(got_n) == len(want_n), (len(got_n), len(want_n))
    diffs = [(g, w) for g, w in zip(got_n, want_n) if not _close(g, w)]
    assert not diffs, diffs[:5]


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b
