"""Watching running streams: one row per micro-batch, written while the query runs."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from airshed.sources.store import TableStore

HEALTH = ("query_name string, run_id string, batch_id long, batch_time timestamp, watermark timestamp, input_rows long, "
          "late_rows long, state_rows long, seconds double")


def _instant(text: str | None) -> datetime.datetime | None:
    return datetime.datetime.fromisoformat(text.replace("Z", "+00:00")) if text else None


class HealthListener(StreamingQueryListener):
    """Adds a row to ``table`` for each micro-batch of the queries named ``names`` (all queries if None).

    A row has the watermark that the batch worked with, the rows it read, those
    it dropped as late, the rows held in state and how long it took.
    """

    def __init__(self, store: TableStore, table: str = "stream_health", names: set[str] | None = None):
        self.store, self.table, self.names = store, table, names

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if self.names is not None and progress.name not in self.names:
            return
        states = progress.stateOperators
        row = (progress.name, str(progress.runId), progress.batchId, _instant(progress.timestamp),
               _instant((progress.eventTime or {}).get("watermark")), progress.numInputRows,
               sum(state.numRowsDroppedByWatermark for state in states), sum(state.numRowsTotal for state in states),
               progress.batchDuration / 1000)
        self.store.append(self.table, self.store.spark.createDataFrame([row], HEALTH).coalesce(1),
                          version=progress.batchId, writer=str(progress.runId))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def watched(spark: SparkSession, start, store: TableStore) -> DataFrame:
    """Run the query that ``start`` starts to its end and return the health of its micro-batches."""
    listener = HealthListener(store)
    spark.streams.addListener(listener)
    try:
        query = start()
        query.awaitTermination()
        # Progress is told to listeners in order, so an empty bus has told it all.
        spark._jsparkSession.sparkContext().listenerBus().waitUntilEmpty(60_000)
    finally:
        spark.streams.removeListener(listener)
    return store.read(listener.table) if store.exists(listener.table) else spark.createDataFrame([], HEALTH)
