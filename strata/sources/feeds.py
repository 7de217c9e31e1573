"""Access to the raw feeds of one delivery folder.

A delivery folder holds one parquet table per feed.  Batch 1 is the history,
later batches are changes; the change feeds carry ``batchid``, ``cdc_flag`` and
``cdc_dsn`` columns.  The delivery's control totals state the days each batch
covers.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# The twelve raw feeds of the brokerage warehouse.
FEEDS = [
    "finwire", "hr_employees", "customer_actions", "customer_cdc", "account_cdc",
    "prospects", "trades", "trade_history", "cash_transactions", "holding_history",
    "watch_history", "daily_market",
]

# The seven change feeds (full-row CDC after batch 1).
CDC_FEEDS = [
    "customer_cdc", "account_cdc", "trades", "cash_transactions",
    "holding_history", "watch_history", "daily_market",
]

# Feeds delivered only with the history (batch 1).
HISTORY_ONLY = ["finwire", "hr_employees", "customer_actions", "trade_history"]

# Code lists with their columns, delivered with the history.
CODE_LISTS = {
    "industries": "in_id string, in_name string, in_sc_id string",
    "tax_rates": "tx_id string, tx_name string, tx_rate decimal(6,5)",
    "type_codes": "tc_id string, tc_list string, tc_name string, tc_is_sell int, tc_is_mrkt int",
}

CONTROL_SCHEMA = "dataset string, batchid int, date date, attribute string, value bigint, dvalue decimal(15,5)"


def date_key(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def files_under(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """(path, bytes, time of change) of all files that a pattern names, those in folders included."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found, waiting = [], list(fs.globStatus(path) or [])
    while waiting:
        status = waiting.pop()
        if status.isDirectory():
            waiting.extend(fs.listStatus(status.getPath()))
        elif not status.getPath().getName().startswith(("_", ".")):
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:32]


def _measures(rows: DataFrame) -> list[Column]:
    """Count and hash sum of rows, which don't depend on their order or files."""
    hashed = F.xxhash64(*[F.col(c) for c in sorted(rows.columns)])
    # The halves of the hashes are added up as integers, which is much faster than adding decimals.
    high, low = F.sum(F.shiftright(hashed, 32)), F.sum(hashed.bitwiseAND(0xFFFFFFFF))
    total = high.cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + low.cast("decimal(20,0)")
    return [F.count(F.lit(1)).alias("n"), total.cast("decimal(38,0)").cast("string").alias("h")]


class Feeds:
    """The feeds of one delivery folder, read lazily with pushdown-friendly scans."""

    def __init__(self, spark: SparkSession, folder: str,
                 windows: dict[int, tuple[dt.date, dt.date]] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._windows = windows

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def batch(self, name: str, batch: int) -> DataFrame:
        """Rows of one batch of a feed; feeds without a ``batchid`` column belong to batch 1."""
        rows = self.table(name)
        if name in HISTORY_ONLY:
            return rows if batch == 1 else rows.limit(0)
        return rows.filter(f"batchid = {int(batch)}")

    def _has(self, name: str) -> bool:
        return bool(files_under(self.spark, f"{self.folder}/{name}.parquet"))

    def code_list(self, name: str) -> DataFrame:
        """One of the code lists; empty if the delivery lacks it."""
        if self._has(name):
            return self.table(name)
        return self.spark.createDataFrame([], CODE_LISTS[name])

    def control_totals(self) -> DataFrame | None:
        """What the sender states about each batch, or None if the delivery doesn't say."""
        return self.table("control_totals") if self._has("control_totals") else None

    # -- batches ----------------------------------------------------------
    @cached_property
    def windows(self) -> dict[int, tuple[dt.date, dt.date]]:
        """First and last day of every delivered batch."""
        if self._windows:
            return self._windows
        totals = self.control_totals()
        if totals is None:
            raise ValueError(f"{self.folder} states no batch dates; pass windows")
        days = (totals.filter((F.col("dataset") == "Batch") & F.col("date").isNotNull())
                .groupBy("batchid").agg(F.min("date").alias("first"), F.max("date").alias("last")).collect())
        return {int(r["batchid"]): (r["first"], r["last"]) for r in days}

    @property
    def batches(self) -> list[int]:
        return sorted(self.windows)

    def batch_date(self, batch: int) -> dt.date:
        """The day a batch was delivered: the last one it covers."""
        return self.windows[batch][1]

    def batch_date_key(self, batch: int) -> int:
        return date_key(self.batch_date(batch))

    # -- changes to the delivery ------------------------------------------
    def stamp(self) -> str:
        """Changes whenever a file of the delivery does."""
        return digest(files_under(self.spark, f"{self.folder}/*.parquet"))

    def digests(self) -> dict[int, str]:
        """A digest of the rows of each batch over all feeds, whatever files hold them."""
        frames = []
        for name in [*FEEDS, *CODE_LISTS]:
            rows = self.code_list(name) if name in CODE_LISTS else self.table(name)
            batch = F.lit(1) if name in [*HISTORY_ONLY, *CODE_LISTS] else F.col("batchid").cast("int")
            frames.append(rows.groupBy(batch.alias("batch")).agg(*_measures(rows)).select(F.lit(name).alias("feed"), "*"))
        found: dict[int, list] = {b: [] for b in self.batches}
        for r in reduce(DataFrame.unionByName, frames).collect():
            found.setdefault(r["batch"], []).append((r["feed"], r["n"], r["h"]))
        return {b: self._digest(b, rows) for b, rows in found.items() if b is not None}

    def _digest(self, batch: int, found: list[tuple[str, int, str]]) -> str:
        return digest((self.windows.get(batch), sorted(row for row in found if row[1])))

    def measured(self, name: str, batch: int, seen: Observation) -> DataFrame:
        """Rows of one batch of a feed, measured for the batch's digest by whatever reads them."""
        rows = self.batch(name, batch)
        return rows.observe(seen, *_measures(rows))

    def measured_digest(self, batch: int, seen: dict[str, Observation]) -> str:
        """The digest of a batch, as in ``digests``, from what was measured while its feeds were read."""
        found = [(name, s.get.get("n", 0), s.get.get("h")) for name, s in seen.items()]
        if batch == 1:
            lists = {name: self.code_list(name) for name in CODE_LISTS}
            found += [(name, *rows.agg(*_measures(rows)).first()) for name, rows in lists.items()]
        return self._digest(batch, found)
