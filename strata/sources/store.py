"""A folder of parquet tables written per load batch and published by a commit log.

Every write goes to a fresh folder ``<table>/load_batch=<b>/step=<s>/run=<id>``
and only becomes visible when a record naming it is appended to ``_commits``.
Nothing is ever overwritten or deleted, so a job that dies half way leaves an
unpublished folder behind and a rerun simply writes and publishes a new one:
the tables then read exactly as after an uninterrupted run.

A commit record is an empty marker file whose name carries the record
(sequence, table, batch, step, run id, rows); publishing and reading the log are
file-system calls on the driver, not Spark jobs.

A batch whose source has changed is withdrawn, with all later ones, by a record
that hides what they published; they are then loaded again.

Readers see, per (table, batch, step), the last published folder.  Tables whose
rows change between batches are read as the newest row per key, where a later
load batch supersedes an earlier one.  Once the later batches have grown to a
share of such a table, its newest rows are written together as a merged base.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.keyed import restrict

#: Ending of the table that holds another one's merged base.
MERGED = "_merged"


class TableStore:
    """Parquet tables under ``root`` with an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._published: dict[tuple[str, int, str], str] | None = None
        self._frames: dict[tuple, DataFrame] = {}
        self._rows: dict[tuple[str, int, str], int] = {}
        self._schemas: dict[str, StructType] = {}

    # -- commit log -------------------------------------------------------
    def _commit_dir(self):
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _table_path(self, table: str, batch: int, step: str, run: str) -> str:
        return f"{self.root}/{table}/load_batch={batch}/step={step}/run={run}"

    def _log(self) -> dict[tuple[str, int, str], str]:
        if self._published is None:
            fs, path = self._commit_dir()
            records = []
            if fs.exists(path):
                for status in fs.listStatus(path):
                    parts = status.getPath().getName().split("~")
                    if len(parts) == 6:
                        seq, table, batch, step, run, rows = parts
                        records.append((int(seq), table, int(batch), step, run, int(rows)))
            latest: dict[tuple[str, int, str], str] = {}
            for _seq, table, batch, step, run, rows in sorted(records):
                if table == "_withdrawn":
                    latest = {k: v for k, v in latest.items() if k[1] < batch}
                else:
                    self._show(latest, table, batch, step, run)
                    self._rows[(table, batch, step)] = rows
            self._published = latest
        return self._published

    def _show(self, published: dict, table: str, batch: int, step: str, run: str) -> None:
        """Make a run the visible one; a merged base that holds an older run of its batch is dropped."""
        for stale in [k for k in published if k[0] == table + MERGED and k[1] >= batch]:
            del published[stale]
        published[(table, batch, step)] = self._table_path(table, batch, step, run)

    def _publish(self, table: str, batch: int, step: str, run: str, rows: int = 0) -> None:
        fs, path = self._commit_dir()
        name = f"{time.time_ns():020d}~{table}~{batch}~{step}~{run}~{rows}"
        fs.create(self.spark._jvm.org.apache.hadoop.fs.Path(path, name), False).close()
        self._show(self._log(), table, batch, step, run)

    def has(self, table: str, batch: int, step: str = "main") -> bool:
        return (table, batch, step) in self._log()

    def step_done(self, step: str, batch: int) -> bool:
        return self.has("_steps", batch, step)

    def mark_step(self, step: str, batch: int) -> None:
        self._publish("_steps", batch, step, "done")

    def withdraw(self, batch: int) -> None:
        """Hide everything that ``batch`` and later ones published."""
        self._publish("_withdrawn", batch, "from", "here")
        self._published = None

    def note(self, name: str, batch: int, value: str) -> None:
        """Remember a short text under a name; the last one counts."""
        self._publish(f"_{name}", batch, "note", value)

    def noted(self, name: str, batch: int) -> str | None:
        path = self._log().get((f"_{name}", batch, "note"))
        return None if path is None else path.rpartition("run=")[2]

    # -- writes -----------------------------------------------------------
    def write(self, df: DataFrame, table: str, batch: int, step: str = "main") -> int:
        """Write ``df`` as the rows of ``table`` loaded by ``batch`` (one step's share).

        Returns the number of rows written, observed during the write itself.
        """
        run = uuid.uuid4().hex
        path = self._table_path(table, batch, step, run)
        seen = Observation(f"rows_{run}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.option("compression", "zstd").parquet(path)
        rows = int(seen.get.get("rows", 0))
        self._rows[(table, batch, step)] = rows
        self._publish(table, batch, step, run, rows)
        return rows

    def rows_written(self, table: str, first: int, last: int | None = None) -> int:
        """How many rows the batches ``first`` to ``last`` (default: only the first) wrote into ``table``."""
        return sum(self._rows[k] for k in self._log() if k[0] == table and first <= k[1] <= (last or first))

    # -- reads ------------------------------------------------------------
    def paths(self, table: str, as_of: int | None = None) -> list[tuple[int, str]]:
        return sorted((b, p) for (t, b, _s), p in self._log().items()
                      if t == table and not t.startswith("_") and (as_of is None or b <= as_of))

    def read(self, table: str, as_of: int | None = None, only: int | None = None) -> DataFrame:
        """All published rows of ``table`` loaded up to batch ``as_of`` (or by batch ``only``), with ``load_batch``.

        One scan over the published folders; ``load_batch`` comes from the
        folder layout through partition discovery.
        """
        parts = [(b, p) for b, p in self.paths(table, as_of) if only is None or b == only]
        if not parts:
            raise KeyError(f"table {table!r} has no published rows up to batch {only or as_of}")
        key = (table, tuple(parts))
        cached = self._frames.get(key)
        if cached is None:
            reader = self.spark.read.option("basePath", f"{self.root}/{table}")
            if table in self._schemas:  # known from an earlier read, which saves a job
                reader = reader.schema(self._schemas[table])
            cached = (reader.parquet(*[p for _, p in parts]).drop("step", "run")
                      .withColumn("load_batch", F.col("load_batch").cast("int")))
            self._schemas[table] = cached.drop("load_batch").schema
            self._frames[key] = cached
        return cached

    def read_latest(self, table: str, key: list[str], as_of: int | None = None) -> DataFrame:
        """The newest row per ``key``: a row loaded by a later batch replaces earlier ones.

        The base, which is the last merged one or else the first batch, is never
        sorted or windowed: the newest of the later (small) batches' rows are
        picked with a window, and the base contributes only its rows whose key
        no later batch touched.  The later keys are sent to every task while
        they are few, so reading costs a scan of the base, not a shuffle.
        """
        parts, merged = self.paths(table, as_of), self.paths(table + MERGED, as_of)
        start = merged[-1][0] if merged else parts[0][0]
        cache_key = ("latest", table, tuple(key), tuple(parts), tuple(merged))
        cached = self._frames.get(cache_key)
        if cached is None:
            if merged:
                cached = (self.read(table + MERGED, only=start).drop("load_batch")
                          .withColumnRenamed("_loaded_by", "load_batch"))
            else:
                cached = self.read(table, only=start)
            if parts[-1][0] > start:
                later = self.read(table, as_of).filter(F.col("load_batch") > start)
                w = Window.partitionBy(*key).orderBy(F.col("load_batch").desc())
                newest = later.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
                cached = restrict(cached, later, key, "left_anti",
                                  self.rows_written(table, start + 1, parts[-1][0])).unionByName(newest)
            self._frames[cache_key] = cached
        return cached

    def merge_base(self, table: str, key: list[str], batch: int, share: float = 0.1) -> bool:
        """Write the newest row per key as the new base if the rows since the last one exceed ``share`` of it.

        So the part that readers must reconcile stays small, while a table is
        rewritten only after it has changed by that share.
        """
        merged = self.paths(table + MERGED, batch)
        start = merged[-1][0] if merged else self.paths(table, batch)[0][0]
        base = self.rows_written(table + MERGED if merged else table, start)
        if self.rows_written(table, start + 1, batch) <= share * base:
            return False
        rows = self.read_latest(table, key, batch).withColumnRenamed("load_batch", "_loaded_by")
        self.write(rows, table + MERGED, batch)
        return True
