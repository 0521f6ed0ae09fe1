"""A folder of result tables that are replaced, merged or appended to atomically.

What readers see is one small file, ``<root>/state/<thousands>/<number>.json``,
which names the folders that make up each table.  A change writes its rows
first and then the next state, so a job that fails half-way leaves every table
as it was, and tables changed together (the nine batch reports) change all at
once.  Opening a store lists two small folders and reads the newest file,
however many changes came before.

One application writes to a store at a time, from as many threads as it likes;
any number may read.  Rows that are no longer part of a table are kept;
removing them is a retention decision left to the operator.
"""

from __future__ import annotations

import hashlib
import json
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Merges after which a table is written whole again, so a read joins few parts.
CHANGES_KEPT = 20

#: Column of a merged part that says how recent its rows are.
RECENCY = "_recency"

#: Folder levels of appended batches, read back as columns of these names.
WRITER, BATCH = "_store_writer", "_store_batch"

_locks: dict[str, threading.RLock] = {}


class TableStore:
    """Result tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._lock = _locks.setdefault(self.root, threading.RLock())

    # -- the state file -------------------------------------------------------
    def _files(self):
        """The file system that holds the store, and a maker of its paths."""
        make = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        return make(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), make

    def _state(self) -> dict:
        """The newest state: its number, and each table by name."""
        files, path = self._files()
        folder = f"{self.root}/state"
        for _ in range(2):  # the thousands, then the file
            if not files.exists(path(folder)):
                return {"number": 0, "tables": {}}
            names = [entry.getPath().getName() for entry in files.listStatus(path(folder))]
            folder = f"{folder}/{max(name for name in names if name[0].isdigit())}"
        stream = files.open(path(folder))
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, changes: dict[str, dict]) -> None:
        """Make changed tables visible together."""
        with self._lock:
            state = self._state()
            number = state["number"] + 1
            state = {"number": number, "tables": state["tables"] | changes}
            files, path = self._files()
            folder = f"{self.root}/state/{number // 1000:09d}"
            draft = path(f"{self.root}/drafts/{uuid.uuid4().hex}")
            stream = files.create(draft)
            stream.write(bytearray(json.dumps(state).encode()))
            stream.close()
            files.mkdirs(path(folder))
            if not files.rename(draft, path(f"{folder}/{number:012d}.json")):
                raise OSError(f"could not write state {number} of {self.root}")

    def _table(self, name: str) -> dict | None:
        return self._state()["tables"].get(name)

    def _write(self, name: str, rows: DataFrame) -> str:
        folder = f"{self.root}/tables/{name}/{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        return folder

    # -- reading --------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return self._table(name) is not None

    def names(self) -> list[str]:
        """All tables of the store."""
        return sorted(self._state()["tables"])

    def is_done(self, name: str, version: int | None, writer: str) -> bool:
        """Whether ``writer`` has already changed the table by its batch ``version``."""
        return version is not None and version <= ((self._table(name) or {}).get("done", {}).get(_mark(writer), -1))

    def parts(self, name: str) -> int:
        """How many parts a read of the table puts together."""
        return len(self._table(name)["parts"])

    def read(self, name: str) -> DataFrame:
        """The table as last committed."""
        table = self._table(name)
        if table is None:
            raise KeyError(f"no committed table {name!r} in {self.root}")
        return self._rows(table)

    def _rows(self, table: dict) -> DataFrame:
        schema = T.StructType.fromJson(table["schema"])
        if len(table["parts"]) < 2:
            rows = self.spark.read.schema(schema).parquet(*table["parts"]) if table["parts"] else None
        else:
            dated = T.StructType([*schema, T.StructField(RECENCY, T.LongType())])
            rows = self.spark.read.schema(dated).parquet(*table["parts"]).fillna(0, [RECENCY])
            newest = F.max(RECENCY).over(Window.partitionBy(*table["keys"]))  # a key has a row for each change at most
            rows = rows.withColumn("_newest", newest).where(F.col(RECENCY) == F.col("_newest")).select(schema.names)
        if not table["log"]:
            return rows
        log = self._log(table, table["done"])
        return log if rows is None else rows.unionByName(log)

    def _log(self, table: dict, finished: dict[str, int]) -> DataFrame:
        """Appended rows: of each writer in ``finished``, the batches up to that number."""
        schema = T.StructType.fromJson(table["schema"])
        batches = T.StructType([*schema, T.StructField(WRITER, T.StringType()), T.StructField(BATCH, T.LongType())])
        done = F.lit(False)  # a batch counts once its writer has finished it
        for writer, version in finished.items():
            done = done | ((F.col(WRITER) == writer) & (F.col(BATCH) <= version))
        return self.spark.read.schema(batches).parquet(table["log"]).where(done).select(schema.names)

    def appended(self, name: str, writer: str) -> DataFrame:
        """The rows that ``writer`` has added to a table since it was last written whole."""
        table, mark = self._table(name), _mark(writer)
        if not table["log"]:
            return self._rows(table).limit(0)
        return self._log(table, {mark: table["done"].get(mark, -1)})

    # -- writing --------------------------------------------------------------
    def stage(self, name: str, df: DataFrame) -> dict:
        """Write ``df`` as a whole table that is not visible yet."""
        return {"schema": json.loads(df.schema.json()), "parts": [self._write(name, df)], "keys": None, "log": None,
                "done": (self._table(name) or {}).get("done", {})}

    def staged(self, table: dict) -> DataFrame:
        """The rows of a staged table."""
        return self._rows(table)

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a table with ``df`` (visible once written completely)."""
        self._commit({name: self.stage(name, df)})

    def replace_all(self, tables: dict[str, DataFrame], parallel: int = 4, staged: dict[str, dict] | None = None) -> None:
        """Replace several tables at once, also those ``staged`` before: all change or none does.

        The tables are independent, so up to ``parallel`` of them are written
        at once (Spark runs jobs submitted from several threads side by side).
        """
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            futures = {name: pool.submit(self.stage, name, df) for name, df in tables.items()}
            self._commit((staged or {}) | {name: future.result() for name, future in futures.items()})

    def merge(self, name: str, updates: DataFrame, keys: list[str],
              version: int | None = None, writer: str = "") -> None:
        """Upsert ``updates`` by ``keys`` (null matches null): rows with a key
        in ``updates`` are replaced, other rows stay.

        With an explicit ``version`` (a stream's batch id), a version that the
        same ``writer`` has committed is not written again, so replaying a batch
        leaves the table unchanged.
        """
        self.apply({name: updates}, {name: keys}, version, writer)

    def apply(self, tables: dict[str, DataFrame], keys: dict[str, list[str]],
              version: int | None = None, writer: str = "") -> None:
        """Change several tables at once: those named in ``keys`` are merged by them, others replaced.

        A merge writes only its rows; readers take the newest rows of each key.
        After ``CHANGES_KEPT`` merges, or when the keys differ from those of the
        merges before, the table is written whole.
        """
        if all(self.is_done(name, version, writer) for name in tables):
            return
        changes = {}
        for name, rows in tables.items():
            table = self._table(name)
            if table is None or name not in keys:
                changes[name] = self.stage(name, rows)
            else:
                changes[name] = self._merged(name, table, rows, keys[name])
            if version is not None:
                changes[name]["done"] = changes[name]["done"] | {_mark(writer): version}
        self._commit(changes)

    def _merged(self, name: str, table: dict, updates: DataFrame, keys: list[str]) -> dict:
        schema = T.StructType.fromJson(table["schema"])
        updates = updates.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema])
        if len(table["parts"]) > CHANGES_KEPT or table["log"] or table["keys"] not in (None, keys):
            current = self._rows(table)
            same = [current[key].eqNullSafe(updates[key]) for key in keys]
            return self.stage(name, current.join(updates, same, "left_anti").unionByName(updates))
        recent = updates.withColumn(RECENCY, F.lit(len(table["parts"])).cast("long"))
        return table | {"keys": keys, "parts": [*table["parts"], self._write(name, recent)]}

    def append(self, name: str, rows: DataFrame, version: int | None = None, writer: str = "") -> None:
        """Add ``rows`` to a table; what is there is not rewritten.

        A ``version`` that the same ``writer`` has committed is skipped, and a
        replayed batch that failed before its commit overwrites its own folder,
        so each batch lands exactly once.  Batches of a writer come in rising order.
        """
        self.append_all({name: rows}, version, writer)

    def append_all(self, tables: dict[str, DataFrame], version: int | None = None, writer: str = "",
                   replace: dict[str, DataFrame] | None = None) -> None:
        """Add rows to several tables at once, and replace those in ``replace`` together with them."""
        if all(self.is_done(name, version, writer) for name in tables):
            return
        mark = _mark(writer)
        changes = {name: self.stage(name, rows) for name, rows in (replace or {}).items()}
        for name, rows in tables.items():
            table = self._table(name) or {"schema": json.loads(rows.schema.json()), "parts": [], "keys": None,
                                          "log": None, "done": {}}
            if len(table["parts"]) > 1:  # merged parts are told apart by recency, which appended rows lack
                table = self.stage(name, self._rows(table))
            if not table["log"]:  # earlier batches of any writer are in the parts
                table = table | {"log": f"{self.root}/tables/{name}/log-{uuid.uuid4().hex}"}
            batch = table["done"].get(mark, -1) + 1 if version is None else version
            rows.write.mode("overwrite").parquet(f"{table['log']}/{WRITER}={mark}/{BATCH}={batch}")
            changes[name] = table | {"done": table["done"] | {mark: batch}}
        self._commit(changes)


def _mark(writer: str) -> str:
    """A short name for a writer that is fit for a folder."""
    return "w" + hashlib.sha1(writer.encode()).hexdigest()[:12]
