"""Runnable daily-summary queries: each takes a session and the folder that
holds the input tables (``<folder>/<table>.parquet``) and returns a
DataFrame.  Jobs that write (zones, merged tables) write under a fresh
folder of the session's work root (``spark.checkpoint.dir``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import arrivals, curate, reports, series, sites, summaries, versions
from airshed.plans.batch import run_batch_reports, take_in_rows
from airshed.session import fresh_folder
from airshed.sources.store import TableStore
from airshed.sources.tables import read_table, spread, table_path


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "daily_summary"))


def _revisions(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "daily_revisions"))


# -- the nine reports and their variants ---------------------------------
def city_pollutant_totals(spark, folder):
    return reports.city_pollutant_totals(_daily(spark, folder))


def city_yearly_average(spark, folder):
    return reports.city_yearly_average(_daily(spark, folder))


def top_cities(spark, folder):
    return reports.top_cities(_daily(spark, folder))


def top_location(spark, folder):
    return reports.top_location(_daily(spark, folder))


def max_daily_pollutants(spark, folder):
    return reports.max_daily_pollutants(_daily(spark, folder))


def top_years(spark, folder):
    return reports.top_years(_daily(spark, folder))


def county_record_counts(spark, folder):
    return reports.county_record_counts(_daily(spark, folder))


def county_average(spark, folder):
    return reports.county_average(_daily(spark, folder))


def county_pollutant_range(spark, folder):
    return reports.county_pollutant_range(_daily(spark, folder))


def top_pollution_ranges(spark, folder):
    return reports.top_pollution_ranges(_daily(spark, folder))


def county_pollutant_rank(spark, folder):
    return reports.county_pollutant_rank(_daily(spark, folder))


def county_running_average(spark, folder):
    return reports.county_running_average(_daily(spark, folder))


def window_extremes(spark, folder):
    return reports.window_extremes(_daily(spark, folder))


def window_row_number(spark, folder):
    return reports.window_row_number(_daily(spark, folder))


# -- summaries ---------------------------------------------------------------
def monthly_city_average(spark, folder):
    return summaries.monthly_city_average(_daily(spark, folder))


def state_county_rollup(spark, folder):
    return summaries.state_county_rollup(_daily(spark, folder))


def city_pollutant_pivot(spark, folder):
    return summaries.city_pollutant_pivot(_daily(spark, folder))


def distinct_sites_per_county(spark, folder):
    return summaries.distinct_sites_per_county(_daily(spark, folder))


def pollutant_percentiles(spark, folder):
    return summaries.pollutant_percentiles(_daily(spark, folder))


def yearly_trend(spark, folder):
    return summaries.yearly_trend(_daily(spark, folder))


def city_year_over_year(spark, folder):
    return summaries.city_year_over_year(_daily(spark, folder))


def county_top_cities(spark, folder):
    return summaries.county_top_cities(_daily(spark, folder))


def value_histogram(spark, folder):
    return summaries.value_histogram(_daily(spark, folder))


def site_parameter_summary(spark, folder):
    return summaries.site_parameter_summary(_daily(spark, folder))


def unit_conflicts(spark, folder):
    return summaries.unit_conflicts(_daily(spark, folder))


def place_name_variants(spark, folder):
    return summaries.place_name_variants(_daily(spark, folder))


def coordinate_variants(spark, folder):
    return summaries.coordinate_variants(_daily(spark, folder))


# -- site series -------------------------------------------------------------
def site_day_over_day_change(spark, folder):
    return series.site_day_over_day_change(_daily(spark, folder))


def exceedance_days(spark, folder):
    return series.exceedance_days(_daily(spark, folder))


def longest_exceedance_run(spark, folder):
    return series.longest_exceedance_run(_daily(spark, folder))


def site_coverage(spark, folder):
    return series.site_coverage(_daily(spark, folder))


def missing_day_gaps(spark, folder):
    return series.missing_day_gaps(_daily(spark, folder))


def daily_peak_site(spark, folder):
    return series.daily_peak_site(_daily(spark, folder))


def site_anomaly_flags(spark, folder):
    return series.site_anomaly_flags(_daily(spark, folder))


def gap_interpolation(spark, folder):
    return series.gap_interpolation(_daily(spark, folder))


def pollutant_pair_correlation(spark, folder):
    return series.pollutant_pair_correlation(_daily(spark, folder))


# -- versions ----------------------------------------------------------------
def daily_dedupe(spark, folder):
    return versions.daily_dedupe(read_table(spark, folder, "daily_summary"))


def daily_latest_version(spark, folder):
    return versions.daily_latest_version(_daily(spark, folder))


def daily_upsert(spark, folder):
    """Merge the revisions into a curated table held in a result store and
    return the merged table as read back."""
    store = TableStore(spark, fresh_folder(spark, "daily-upsert"))
    return upsert_into_store(store, _daily(spark, folder), _revisions(spark, folder))


def upsert_into_store(store: TableStore, summary: DataFrame, revisions: DataFrame,
                      table: str = "daily_curated") -> DataFrame:
    """Apply a revisions delivery to the merged daily table in ``store``.

    The stored table (or ``summary`` on first use) and the revisions are
    merged by natural key into a new version, committed atomically: an
    interrupted merge leaves the old version readable, and applying the same
    revisions again gives the same rows.
    """
    base = store.read(table) if store.exists(table) else summary
    store.replace(table, versions.daily_upsert(base, revisions))
    return store.read(table)


def daily_version_history(spark, folder):
    """Every version of each measurement, from a history table that the revisions were taken into."""
    store = TableStore(spark, fresh_folder(spark, "history"))
    return history_into_store(store, _daily(spark, folder), _revisions(spark, folder))


def history_into_store(store: TableStore, summary: DataFrame, revisions: DataFrame,
                       table: str = "daily_history") -> DataFrame:
    """Take a revisions delivery into the history table (begun from ``summary``) and return the table."""
    base = store.read(table) if store.exists(table) else summary
    store.replace(table, versions.daily_version_history(base, revisions))
    return store.read(table)


def revised_reports(spark, folder):
    """City and pollutant totals before and after the revisions were taken into the reports."""
    store = TableStore(spark, fresh_folder(spark, "revised-reports"))
    before = take_in_rows(store, read_table(spark, folder, "daily_summary"))
    return arrivals.total_changes(before, take_in_rows(store, before, read_table(spark, folder, "daily_revisions")))


def delivery_check(spark, folder):
    """The revisions compared with the daily rows, and merged if no column differs too much."""
    store = TableStore(spark, fresh_folder(spark, "delivery-check"))
    return merge_if_sound(store, _daily(spark, folder), _revisions(spark, folder))


def merge_if_sound(store: TableStore, summary: DataFrame, revisions: DataFrame,
                   limits: dict[str, float] | None = None) -> DataFrame:
    """Check a delivery, write the result as table ``delivery_check`` and return it.

    The delivery is merged into the daily table (see :func:`upsert_into_store`)
    only if no column exceeds its limit.
    """
    store.replace("delivery_check", arrivals.delivery_check(summary, revisions, limits))
    checked = store.read("delivery_check")
    if checked.where("exceeded").isEmpty():
        upsert_into_store(store, summary, revisions)
    return checked


def pollution_surface(spark, folder):
    return sites.pollution_surface(_daily(spark, folder))


def site_series_from_collocated_groups(spark, folder):
    return sites.collocated_series(_daily(spark, folder), spread(read_table(spark, folder, "partner_daily")))


def site_directory(spark, folder):
    return sites.site_directory(_daily(spark, folder))


def sensor_nearest_monitor(spark, folder):
    return sites.sensor_nearest_monitor(spread(read_table(spark, folder, "sensor_export")), _daily(spark, folder))


def unit_normalized_totals(spark, folder):
    return summaries.unit_normalized_totals(_daily(spark, folder), read_table(spark, folder, "unit_conversions"))


def revision_impact(spark, folder):
    return versions.revision_impact(_daily(spark, folder), _revisions(spark, folder))


# -- curation and the batch job -------------------------------------------
def raw_ingest(spark, folder):
    raw = fresh_folder(spark, "raw-zone")
    return curate.raw_ingest(spark, table_path(folder, "daily_summary"), raw)


def curate_daily(spark, folder):
    raw = fresh_folder(spark, "raw-zone")
    curate.raw_ingest(spark, table_path(folder, "daily_summary"), raw)
    return curate.curate_daily(spark, raw, fresh_folder(spark, "processed-zone"))


def daily_validate(spark, folder):
    """Split the daily rows into a typed table and a quarantine; all rows as read back."""
    return curate.validate_to_tables(
        _daily(spark, folder), fresh_folder(spark, "daily-checked")).drop("original")


def curate_by_year(spark, folder):
    return curate.curate_by_year(spark, _daily(spark, folder),
                                 fresh_folder(spark, "processed-by-year"))


def batch_reports(spark, folder):
    root = fresh_folder(spark, "batch")
    return run_batch_reports(spark, table_path(folder, "daily_summary"), f"{root}/raw",
                             f"{root}/processed", TableStore(spark, f"{root}/results"))
