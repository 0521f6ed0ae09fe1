"""Air-quality analytics on Spark.

Daily pollutant summaries are ingested, curated and reported on (totals,
averages, ranges, rankings and series analytics by city, county, site and
year); sensor readings arriving as CSV messages on a topic are decoded and
kept as running aggregates with Structured Streaming.  Every analytic is a
``DataFrame -> DataFrame`` function; I/O lives in :mod:`airshed.sources` and
the end-to-end jobs in :mod:`airshed.plans`.
"""

from airshed.session import build_session, work_root

__all__ = ["build_session", "work_root"]
