"""SQL fragments (DuckDB dialect) that state the typing rules of
:mod:`airshed.functions.values`, for the DuckDB statements the tests compare with."""

from airshed.functions.values import DECIMAL_PATTERN


def measure_sql(col: str) -> str:
    """Text to double: padded decimals, 'NaN' as NaN, anything else null."""
    stripped = rf"regexp_replace({col}, '^[ \t]+|[ \t]+$', '', 'g')"
    return (rf"(CASE WHEN regexp_full_match({col}, '[ \t]*{DECIMAL_PATTERN}[ \t]*') "
            rf"THEN TRY_CAST({stripped} AS DOUBLE) "
            rf"WHEN {stripped} = 'NaN' THEN 'NaN'::DOUBLE END)")


def finite_sql(col: str) -> str:
    """Text to a finite double, else null."""
    m = measure_sql(col)
    return f"(CASE WHEN isfinite({m}) THEN {m} END)"


def day_sql(col: str) -> str:
    """Exact YYYY-MM-DD text naming a real day, as a date."""
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({col} AS DATE) END)")


V = measure_sql("first_max_value")
FV = finite_sql("first_max_value")
DAY = day_sql("date_local")
