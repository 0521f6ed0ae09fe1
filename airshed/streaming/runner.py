"""Starting streaming queries that keep result tables current.

Every query has its own checkpoint folder (offsets, commits and state), so
a stopped query resumes where it left off, and every sink is idempotent per
micro-batch id, so a batch replayed after a failure writes nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airshed.sources.store import TableStore


def _start(result: DataFrame, mode: str, write: Callable[[DataFrame, int], None],
           checkpoint: str, trigger: str | None, name: str | None,
           state_partitions: int | None = None) -> StreamingQuery:
    """Start a query.  ``state_partitions`` sets how many partitions its
    state (and each micro-batch's shuffle) has; it is read when the query
    starts for the first time and then fixed by the checkpoint.  Unset, the
    session's ``spark.sql.shuffle.partitions`` applies."""
    writer = (result.writeStream.outputMode(mode).foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if trigger is None or trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    if not state_partitions:
        return writer.start()
    # The query takes a copy of the session settings when it starts, so the
    # setting is changed only around the start.
    conf = result.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", before)


def start_batches(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: str | None = "availableNow", name: str | None = None) -> StreamingQuery:
    """Hand each micro-batch that has rows, and its id, to ``write``."""
    def kept(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                write(batch, batch_id)
        finally:
            batch.unpersist()
    return _start(rows, "append", kept, checkpoint, trigger, name)


def start_upsert(result: DataFrame, store: TableStore, table: str, keys: list[str],
                 checkpoint: str, trigger: str | None = "availableNow",
                 name: str | None = None, state_partitions: int | None = None
                 ) -> StreamingQuery:
    """Run a streaming aggregate in update mode and merge each micro-batch's
    changed groups into ``table`` by ``keys`` (null matches null).

    Groups a batch did not touch stay as they are; replaying a batch leaves
    the table unchanged.  ``trigger`` is ``"availableNow"`` (process what is
    there, then stop) or a processing-time interval such as ``"1 minute"``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                store.merge(table, batch, keys, version=batch_id, writer=checkpoint)
        finally:
            batch.unpersist()
    return _start(result, "update", write, checkpoint, trigger, name, state_partitions)


def start_overwrite(result: DataFrame, store: TableStore, table: str, checkpoint: str,
                    trigger: str | None = "availableNow", mode: str = "update",
                    name: str | None = None, state_partitions: int | None = None
                    ) -> StreamingQuery:
    """Replace ``table`` with each micro-batch's output, ignoring the batch id.

    In update mode the table then holds only the groups the last batch
    touched; in complete mode it holds every group.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        store.replace(table, batch)
    return _start(result, mode, write, checkpoint, trigger, name, state_partitions)


def start_append(result: DataFrame, store: TableStore, table: str, checkpoint: str,
                 trigger: str | None = "availableNow", name: str | None = None,
                 split: Callable[[DataFrame], dict[str, DataFrame]] | None = None,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Append each micro-batch's rows (finished windows, landed records,
    alerts) to ``table``, each batch exactly once.

    ``split`` may route one batch to several tables: it returns a frame per
    table name, and each is appended under the same batch id.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                store.append_all(split(batch) if split else {table: batch}, batch_id, checkpoint)
        finally:
            batch.unpersist()
    return _start(result, "append", write, checkpoint, trigger, name, state_partitions)
