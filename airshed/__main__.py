"""Command line for the three jobs.

    python -m airshed batch --landing L --raw R --processed P --results S
    python -m airshed publish --export E (--bootstrap-servers B --topic T | --folder F)
    python -m airshed stream --root R (--bootstrap-servers B --topic T | --folder F)

(on a cluster: ``spark-submit --py-files airshed.zip airshed/__main__.py ...``).

``batch`` ingests the landing file, curates it and replaces the nine report
tables in the result store at ``--results`` (or a JDBC database with
``--jdbc-url``).  ``publish`` sends the rows of an export CSV file to the reading
topic, one message per row.  ``stream`` starts the three running reading reports
with their checkpoints under ``--root`` and runs until stopped.  Where it begins
without saved progress is set by ``--start``: ``earliest``, ``latest`` or a time.
"""

from __future__ import annotations

import argparse
import datetime
import os

from airshed.plans.batch import run_batch_reports
from airshed.plans.stream import publish_export, start_stream_reports
from airshed.session import build_session
from airshed.sources.jdbc import JdbcStore
from airshed.sources.store import TableStore
from airshed.streaming.jobs import TopicSource


def topic_source(args: argparse.Namespace) -> TopicSource:
    """The topic and where to begin in it, as the command line says."""
    source = TopicSource(folder=args.folder, bootstrap_servers=args.bootstrap_servers, topic=args.topic,
                         max_offsets_per_trigger=args.records_per_batch)
    if args.start in ("earliest", "latest"):
        source.starting_offsets = args.start
    else:
        at = datetime.datetime.fromisoformat(args.start)
        source.starting_time = at if at.tzinfo else at.replace(tzinfo=datetime.timezone.utc)
    return source


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="airshed")
    jobs = parser.add_subparsers(dest="job", required=True)
    batch = jobs.add_parser("batch", help="ingest, curate and write the nine daily reports")
    batch.add_argument("--landing", required=True, help="landing CSV (or Parquet) path")
    batch.add_argument("--raw", required=True, help="raw-zone folder")
    batch.add_argument("--processed", required=True, help="processed-zone folder")
    batch.add_argument("--results", help="result-store folder")
    batch.add_argument("--jdbc-url", help="write the reports to this JDBC database instead; "
                            "the password is read from AIRSHED_JDBC_PASSWORD")
    batch.add_argument("--jdbc-user")
    publishing = jobs.add_parser("publish", help="send an export CSV file to the reading topic")
    publishing.add_argument("--export", required=True, help="CSV file or folder, columns named by its header")
    stream = jobs.add_parser("stream", help="run the three running reading reports")
    stream.add_argument("--root", required=True, help="folder for checkpoints and results")
    stream.add_argument("--start", default="earliest", help="earliest, latest or an ISO time (UTC unless it says "
                        "otherwise), for a Kafka topic without saved progress")
    stream.add_argument("--records-per-batch", type=int, help="most records of a Kafka topic to read at once")
    for job in (publishing, stream):
        job.add_argument("--bootstrap-servers")
        job.add_argument("--topic", default="aq_readings")
        job.add_argument("--folder", help="folder of recorded topic records instead of Kafka")
    stream.add_argument("--trigger", default="1 minute", help="processing-time interval")
    args = parser.parse_args(argv)
    if args.job != "batch" and bool(args.folder) == bool(args.bootstrap_servers):
        parser.error("give either --bootstrap-servers or --folder")

    spark = build_session(f"airshed-{args.job}")
    if args.job == "batch":
        if args.jdbc_url:
            props = {k: v for k, v in (("user", args.jdbc_user),
                                       ("password", os.environ.get("AIRSHED_JDBC_PASSWORD"))) if v}
            store = JdbcStore(spark, args.jdbc_url, props)
        else:
            store = TableStore(spark, args.results)
        run_batch_reports(spark, args.landing, args.raw, args.processed, store).show()
        return
    if args.job == "publish":
        publish_export(spark, args.export, args.bootstrap_servers, args.topic, args.folder)
        return
    source = topic_source(args)
    store = TableStore(spark, f"{args.root}/store")
    start_stream_reports(spark, source, store, args.root, trigger=args.trigger)
    spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
