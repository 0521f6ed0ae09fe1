"""Small helpers for operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Rows go back to Spark in batches of about this many payload bytes.
BATCH_BYTES = 6 << 20

#: Bytes of text in a block that a task handles as a whole, on average.
BLOCK_BYTES = 4 << 20


class Memo(dict):
    """Remembers what ``compute`` gives for short keys; empties itself when it grows too large."""

    def __init__(self, compute: Callable[[str], object], most: int = 150_000):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key: str):
        value = self.compute(key)
        if len(key) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[key] = value
        return value


_held: tuple[object, object] = (None, None)


def keep_only(of: object, make: Callable[[], object]):
    """What ``make`` gives, kept in this process until it is asked for something else than ``of``.

    Spark hands its Python workers on from one operator to the next.  What one
    remembers makes room for the next one's, so a worker never holds several.
    """
    global _held
    owner, value = _held
    if owner is not of:
        _held = (None, None)
        del value
        value = make()
        _held = (of, value)
    return value


def chunks(text: str) -> list[str]:
    """The text between single blanks and line breaks; joined by one character each, they are the text."""
    return text.replace("\n", " ").split(" ")


def spare_name(frame: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column has that name in any case."""
    taken = {name.lower() for name in frame.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted


def add_columns(frame: DataFrame, source: str, fields: StructType,
                compute: Callable[[list], dict[str, list]],
                keep: list[str] | None = None, most: int = BATCH_BYTES) -> DataFrame:
    """``frame`` with columns computed from the values of ``source`` in Arrow batches.

    ``compute`` gets a list of values and returns one list per new field.  It
    is called on slices of about ``most`` bytes, so memory follows the longest
    value and not the number of rows in a batch.  Columns of ``frame`` named
    like a new field are replaced.  ``keep`` limits the columns carried along.
    """
    new = {field.name.lower() for field in fields}
    kept = [name for name in (frame.columns if keep is None else keep) if name.lower() not in new]
    given = spare_name(frame, "input_value")
    at = kept.index(source) if source in kept else len(kept)  # a text that is kept travels once
    schema = StructType([frame.schema[name] for name in kept] + list(fields))
    names = [field.name for field in fields]

    def run(source_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source_batches:
            for part in slices(batch, at, most):
                made = compute(part.column(at).to_pylist())
                arrays = [part.column(i) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays(
                    arrays + [pa.array(made[name], type=arrow_type(schema[name].dataType))
                              for name in names], names=kept + names)

    columns = [frame[f"`{name}`"] for name in kept]
    if at == len(kept):
        columns.append(frame[f"`{source}`"].alias(given))
    return frame.select(*columns).mapInArrow(run, schema)


def arrow_type(kind):
    """The Arrow type Spark expects for a column of this Spark type."""
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def slices(batch: pa.RecordBatch, by: int, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch cut where the column at position ``by`` has gathered ``most`` bytes."""
    column, start, held = batch.column(by), 0, 0
    size = (pa.types.is_string(column.type) or pa.types.is_binary(column.type)
            or pa.types.is_large_string(column.type))
    if not size or column.nbytes <= most:
        if batch.num_rows:
            yield batch
        return
    import pyarrow.compute as pc

    for row, length in enumerate(pc.fill_null(pc.binary_length(column), 0).to_pylist()):
        if held and held + length > most:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += length
    yield batch.slice(start)


def blocks_for(docs: DataFrame, text: str) -> int:
    """How many blocks to deal texts into: by their bytes, and one for each shuffle partition at least."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1 + size // BLOCK_BYTES, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
