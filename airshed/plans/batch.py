"""The batch job: ingest the landing file, curate it, write the nine reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators import arrivals, reports
from airshed.operators.curate import curate_daily, raw_ingest
from airshed.sources.store import TableStore

# The nine reports in the order the job writes them.
BATCH_REPORTS = [
    "county_average", "county_record_counts", "top_years", "city_pollutant_totals",
    "city_yearly_average", "top_cities", "top_location", "max_daily_pollutants",
    "county_pollutant_range",
]

#: The daily rows behind the reports that :func:`take_in_rows` keeps, one per natural key.
CURRENT_ROWS = "daily_current"


def take_in_rows(store: TableStore, summary: DataFrame, revisions: DataFrame | None = None) -> DataFrame:
    """Merge a delivery into the current daily rows in ``store`` and bring the nine report tables up to date.

    The rows begin with those of ``summary``, if the store has none yet.  They
    and the reports change together, so after a failure all of them are as
    before.  The same delivery again changes nothing.  Returns the current rows.
    """
    held = store.read(CURRENT_ROWS) if store.exists(CURRENT_ROWS) else summary
    merged = store.stage(CURRENT_ROWS, arrivals.current_rows(held, revisions))
    rows = store.staged(merged)
    store.replace_all({reports.REPORT_TABLES[name]: getattr(reports, name)(rows) for name in BATCH_REPORTS},
                      staged={CURRENT_ROWS: merged})
    return rows


def run_batch_reports(spark: SparkSession, landing_path: str, raw_zone: str,
                      processed_zone: str, store, line_breaks: bool = True) -> DataFrame:
    """Ingest, curate, then replace the nine report tables in ``store``.

    ``store`` is a :class:`~airshed.sources.store.TableStore` (the nine
    tables switch together, so a failure leaves all of them at their
    previous version) or a :class:`~airshed.sources.jdbc.JdbcStore`.  Each
    report reads only the columns it needs from the Parquet processed zone.
    ``line_breaks=False`` lets many tasks read a landing CSV without line breaks
    inside its fields.
    Returns one row per report: its name and the rows its table holds when
    read back.
    """
    raw_ingest(spark, landing_path, raw_zone, line_breaks)
    processed = curate_daily(spark, raw_zone, processed_zone)
    tables = {reports.REPORT_TABLES[name]: getattr(reports, name)(processed)
              for name in BATCH_REPORTS}
    store.replace_all(tables)
    counts = [store.read(reports.REPORT_TABLES[name])
              .agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name in BATCH_REPORTS]
    return reduce(DataFrame.unionByName, counts)


def _report_count_sql() -> str:
    parts = [f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ("
             f"{getattr(reports, name.upper() + '_SQL')})" for name in BATCH_REPORTS]
    return "\nUNION ALL\n".join(parts)


# DuckDB: the row count of each report table the job writes.
BATCH_REPORTS_SQL = _report_count_sql()
