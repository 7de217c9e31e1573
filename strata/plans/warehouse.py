"""The warehouse build: a historical load and change batches, step by step.

Batches and their dates come from the delivery.  The warehouse remembers which
rows each batch was built from: a changed batch is withdrawn with those after
it and loaded again, while a new batch is only added.

Each step reads what earlier steps published, writes its tables for one load
batch and is then marked done.  A rerun after a stop skips finished steps and
redoes the rest; because every write lands in a new folder and is published by
an appended commit record, the warehouse ends exactly as after an
uninterrupted run.  Tables whose rows change across batches (customers,
accounts, trades, prospects, watches, market history) store only the new and
changed rows of each batch and are read as the newest row per key.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions import cleanse
from strata.functions.keys import date_key, time_key
from strata.operators.cdc import diff_snapshot, latest_change, merge_scd2
from strata.operators.keyed import restrict
from strata.operators.matching import PERSON_FIELDS, flag_matches
from strata.operators.measures import rolling_extremes
from strata.operators.temporal import current_version_join
from strata.operators.versions import latest_per_key
from strata.plans import dimensions as dims
from strata.plans import facts
from strata.plans.lookups import load_lookups
from strata.session import checkpoint_root, code_tag, path_slug, staged
from strata.sources import finwire
from strata.sources.contracts import rejected_rows, staged_rows
from strata.sources.feeds import CONTROL_SCHEMA, FEEDS, HISTORY_ONLY, Feeds
from strata.sources.store import TableStore

# Natural or surrogate key under which a later batch's row replaces an earlier one.
TABLE_KEYS = {
    "dimcustomer": ["sk_customerid"],
    "dimaccount": ["sk_accountid"],
    "dimtrade": ["tradeid"],
    "prospect": ["agencyid"],
    "factwatches": ["w_c_id", "w_s_symb", "placed"],
    "factmarkethistory": ["dm_s_symb", "dm_date"],
    "accountbalances": ["accountid"],
}

# Warehouse tables counted in the validation log, by the name they have there.
LOGGED_TABLES = {
    "DimAccount": "dimaccount", "DimBroker": "dimbroker", "DimCompany": "dimcompany", "DimCustomer": "dimcustomer",
    "DimDate": "dimdate", "DimSecurity": "dimsecurity", "DimTime": "dimtime", "DimTrade": "dimtrade",
    "FactCashBalances": "factcashbalances", "FactHoldings": "factholdings", "FactMarketHistory": "factmarkethistory",
    "FactWatches": "factwatches", "Financial": "financial", "Industry": "industry", "Prospect": "prospect",
    "StatusType": "statustype", "TaxRate": "taxrate", "TradeType": "tradetype",
}
COUNTED_TABLES = [
    "dimbroker", "dimcompany", "dimcustomer", "dimaccount", "dimsecurity", "dimtrade", "financial",
    "factcashbalances", "factholdings", "factwatches", "factmarkethistory", "prospect",
]

# Foreign keys of each fact table: column -> (parent table, parent column).
FACT_KEYS = {
    "dimtrade": {"sk_accountid": ("dimaccount", "sk_accountid"), "sk_customerid": ("dimcustomer", "sk_customerid"),
                 "sk_securityid": ("dimsecurity", "sk_securityid"), "sk_companyid": ("dimcompany", "sk_companyid"),
                 "sk_brokerid": ("dimbroker", "sk_brokerid"), "sk_createdateid": ("dimdate", "sk_dateid"),
                 "sk_closedateid": ("dimdate", "sk_dateid")},
    "factcashbalances": {"sk_accountid": ("dimaccount", "sk_accountid"),
                         "sk_customerid": ("dimcustomer", "sk_customerid"), "sk_dateid": ("dimdate", "sk_dateid")},
    "factholdings": {"currenttradeid": ("dimtrade", "tradeid"), "sk_customerid": ("dimcustomer", "sk_customerid"),
                     "sk_accountid": ("dimaccount", "sk_accountid"), "sk_securityid": ("dimsecurity", "sk_securityid"),
                     "sk_companyid": ("dimcompany", "sk_companyid"), "sk_dateid": ("dimdate", "sk_dateid")},
    "factmarkethistory": {"sk_securityid": ("dimsecurity", "sk_securityid"),
                          "sk_companyid": ("dimcompany", "sk_companyid"), "sk_dateid": ("dimdate", "sk_dateid"),
                          "sk_fiftytwoweekhighdate": ("dimdate", "sk_dateid"),
                          "sk_fiftytwoweeklowdate": ("dimdate", "sk_dateid")},
    "factwatches": {"sk_customerid": ("dimcustomer", "sk_customerid"), "sk_securityid": ("dimsecurity", "sk_securityid"),
                    "sk_dateid_dateplaced": ("dimdate", "sk_dateid"), "sk_dateid_dateremoved": ("dimdate", "sk_dateid")},
}


def as_rejected(df: DataFrame, job: str, batch: int) -> DataFrame:
    """Rejected rows of a job in one shape: (job, batchid, row as JSON)."""
    return df.select(F.lit(job).alias("job"), F.lit(batch).alias("batchid"),
                     F.to_json(F.struct(*df.columns)).alias("row"))


def _logged(messages: DataFrame, batch: int) -> DataFrame:
    return messages.select(F.localtimestamp().alias("messagedateandtime"), F.lit(batch).alias("batchid"),
                           "messagesource", "messagetext", "messagetype", "messagedata")


class StepStop(RuntimeError):
    """Raised when a build is asked to stop after a given step."""


class Warehouse:
    """A warehouse built from one delivery folder into a table store."""

    def __init__(self, spark: SparkSession, feeds: Feeds, store: TableStore):
        self.spark = spark
        self.feeds = feeds
        self.store = store

    @classmethod
    def for_folder(cls, spark: SparkSession, folder: str, root: str | None = None) -> "Warehouse":
        """The warehouse of ``folder``.

        Its root is ``root`` if given, else a folder per delivery under the
        ``spark.strata.warehouseRoot`` setting, else under the session's
        checkpoint folder (tagged with the library's code fingerprint).
        """
        base = spark.conf.get("spark.strata.warehouseRoot", None)
        if root is None and base:
            root = f"{base.rstrip('/')}/{path_slug(folder)}"
        root = root or f"{checkpoint_root(spark)}/strata-warehouse/{code_tag()}/{path_slug(folder)}"
        return cls(spark, Feeds(spark, folder), TableStore(spark, root))

    # -- reading ----------------------------------------------------------
    def read(self, table: str, as_of: int | None = None) -> DataFrame:
        key = TABLE_KEYS.get(table)
        if key:
            return self.store.read_latest(table, key, as_of)
        return self.store.read(table, as_of)

    _force_batch: int | None = None
    _stop_after: tuple[str, int] | None = None

    def _run(self, step: str, batch: int, fn) -> None:
        if self.store.step_done(step, batch) and batch != self._force_batch:
            return
        fn()
        self.store.mark_step(step, batch)
        if self._stop_after == (step, batch):
            raise StepStop(f"stopped after step {step} of batch {batch}")

    def stop_after(self, step: str, batch: int) -> "Warehouse":
        """Make the build stop (raise ``StepStop``) once ``step`` of ``batch`` is done, as a crash would."""
        self._stop_after = (step, batch)
        return self

    # -- following the delivery -------------------------------------------
    _followed = False

    def follow_delivery(self) -> None:
        """Withdraw the first loaded batch whose rows have changed, and all later ones.

        Rows are compared only if a file of the delivery has changed since the
        last look.  The digests they are compared with were taken while staging
        the batches, so a first load reads its delivery once.
        """
        if self._followed:
            return
        self._followed = True
        stamp = self.feeds.stamp()
        if self.store.noted("delivery", 0) == stamp:
            return
        loaded = [b for b in self.feeds.batches if self.store.noted("source", b)]
        digests = self.feeds.digests() if loaded else {}
        for b in loaded:
            if self.store.noted("source", b) != digests[b]:
                self.store.withdraw(b)
                break
        self.store.note("delivery", 0, stamp)

    # -- shared inputs ----------------------------------------------------
    def accepted(self, feed: str, batch: int = 1) -> DataFrame:
        """The batch's rows of a feed that satisfy its contract."""
        return self.store.read(f"staged_{feed}", only=batch).filter("accepted").drop("load_batch", "broken", "accepted")

    def size(self, batch: int, *feeds: str) -> int:
        """How many rows a batch has of some feeds, rejected ones included."""
        return sum(self.store.rows_written(f"staged_{f}", batch) for f in feeds)

    def cmp(self) -> DataFrame:
        return finwire.companies(self.accepted("finwire"))

    # -- historical load --------------------------------------------------
    def historical_load(self) -> None:
        """Batch 1 of every feed into lookups, calendar, dimensions, facts and logs."""
        self.follow_delivery()
        s, w, b = self.spark, self.store, 1
        self._run("validation", 0, lambda: self._validation(0))
        self._run("stage", b, lambda: self._stage(b))
        self._run("audit", b, lambda: self._control_totals(b))

        def lookups():
            for name, df in load_lookups(self.feeds).items():
                w.write(df, name, b)
        self._run("lookups", b, lookups)
        self._run("dimdate", b, lambda: w.write(dims.dim_date(s), "dimdate", b))
        self._run("dimtime", b, lambda: w.write(dims.dim_time(s), "dimtime", b))

        def company():
            cmp = self.cmp()
            w.write(dims.dim_company(cmp), "dimcompany", b)
            w.write(dims.company_alerts(cmp, b), "dimessages", b, "company_alerts")
        self._run("dimcompany", b, company)
        self._run("dimbroker", b, lambda: w.write(dims.dim_broker(self.accepted("hr_employees")), "dimbroker", b))

        def customer():
            snap = dims.prospect_snapshot(self.accepted("prospects", b), b, self.feeds.batch_date_key(b))
            w.write(dims.dim_customer(self.accepted("customer_actions"), snap), "dimcustomer", b)
            w.write(dims.customer_alerts(self.read("dimcustomer", b), b, self.feeds.batch_date(b)),
                    "dimessages", b, "customer_alerts")
        self._run("dimcustomer", b, customer)
        self._run("prospect", b, lambda: self._prospects(b))

        def account():
            rows, rejected = dims.dim_account(self.accepted("customer_actions"), self.read("dimbroker", b),
                                              self.read("dimcustomer", b))
            w.write(rows, "dimaccount", b)
            w.write(as_rejected(rejected, "dimaccount", b), "rejected", b, "dimaccount")
        self._run("dimaccount", b, account)

        def security():
            cmp = self.cmp()
            sec = finwire.securities(self.accepted("finwire"))
            w.write(dims.dim_security(sec, self.read("dimcompany", b), dims.issuer_aliases(cmp)), "dimsecurity", b)
        self._run("dimsecurity", b, security)

        def financial():
            fin = dims.distinct_fin_lines(self.accepted("finwire"))
            rows, rejected = dims.financial(fin, self.read("dimcompany", b), dims.issuer_aliases(self.cmp()))
            w.write(rows, "financial", b)
            w.write(as_rejected(rejected, "financial", b), "rejected", b, "financial")
        self._run("financial", b, financial)

        def trade():
            rows, rejected = facts.dim_trade(self.accepted("trades"), self.accepted("trade_history"),
                                             self.read("dimsecurity", b), self.read("dimaccount", b))
            w.write(rows, "dimtrade", b)
            w.write(facts.trade_alerts(self.read("dimtrade", b), b), "dimessages", b, "trade_alerts")
            w.write(as_rejected(rejected, "dimtrade", b), "rejected", b, "dimtrade")
        self._run("dimtrade", b, trade)

        def cash():
            w.write(facts.fact_cash_balances(self.accepted("cash_transactions"), self.read("dimaccount", b), b), "factcashbalances", b)
            w.write(latest_balances(self.read("factcashbalances", b)), "accountbalances", b)
        self._run("factcashbalances", b, cash)

        def holdings():
            rows, rejected = facts.fact_holdings(self.accepted("holding_history").distinct(),
                                                 self.read("dimtrade", b), b)
            w.write(rows, "factholdings", b)
            w.write(as_rejected(rejected, "factholdings", b), "rejected", b, "factholdings")
        self._run("factholdings", b, holdings)

        def watches():
            ev = self._watch_events(b)
            w.write(ev, "watchevents", b)
            intervals = facts.watch_intervals(self.read("watchevents", b))
            w.write(facts.fact_watches(intervals, self.read("dimcustomer", b), self.read("dimsecurity", b)),
                    "factwatches", b)
        self._run("factwatches", b, watches)

        def market():
            w.write(facts.distinct_bars(self.accepted("daily_market")).sortWithinPartitions("dm_date"), "marketbars", b)
            rows = facts.fact_market_history(self.read("marketbars", b).drop("load_batch"), self.read("dimsecurity", b),
                                             self.read("dimcompany", b), self.eps(b))
            w.write(rows.sortWithinPartitions("dm_date"), "factmarkethistory", b)
            w.write(facts.earnings_alerts(self.read("factmarkethistory", b), F.col("batchid")),
                    "dimessages", b, "earnings_alerts")
        self._run("factmarkethistory", b, market)
        self._run("validation", b, lambda: self._validation(b))

    def eps(self, as_of: int) -> DataFrame:
        fin = self.read("financial", as_of)
        return facts.quarterly_eps(fin)

    def _stage(self, batch: int) -> None:
        """Write every feed's rows with the rules they break, measured for the batch's digest on the way."""
        names = [f for f in FEEDS if batch == 1 or f not in HISTORY_ONLY]
        seen = {name: Observation() for name in names}
        # Small independent writes, run side by side so that a batch doesn't wait for each in turn.
        with ThreadPoolExecutor(4) as pool:
            writes = [pool.submit(self.store.write, staged_rows(self.feeds.measured(name, batch, seen[name]), name),
                                  f"staged_{name}", batch) for name in names]
            for write in writes:
                write.result()
        self.store.write(reduce(DataFrame.unionByName, [
            rejected_rows(self.store.read(f"staged_{name}", only=batch).drop("load_batch"), name, batch)
            for name in names]), "quarantine", batch)
        self.store.note("source", batch, self.feeds.measured_digest(batch, seen))

    def _control_totals(self, batch: int) -> None:
        """Load what the sender states about the batch into ``audit``."""
        totals = self.feeds.control_totals()
        columns = [c.split()[0] for c in CONTROL_SCHEMA.split(", ")]
        if totals is None:
            totals = self.spark.createDataFrame([], CONTROL_SCHEMA)
        mine = F.col("batchid") == batch
        if batch == 1:
            mine = mine | F.col("batchid").isNull()
        self.store.write(totals.filter(mine).select(*columns), "audit", batch)

    def _watch_events(self, batch: int) -> DataFrame:
        return (self.accepted("watch_history", batch).filter(F.col("w_action").isNotNull())
                .select("w_c_id", "w_s_symb", "w_dts", "w_action", "batchid").distinct())

    def _prospects(self, batch: int) -> None:
        """Merge the batch's prospect list into the stored one and recompute flags."""
        key = self.feeds.batch_date_key(batch)
        snap = dims.prospect_snapshot(self.accepted("prospects", batch), batch, key)
        if batch == 1:
            merged = snap
            stored = None
        else:
            stored = self.read("prospect", batch - 1).drop("load_batch")
            merged = merge_prospects(stored.drop("iscustomer"), snap, batch, key)
        customers = self.read("dimcustomer", batch).filter(F.col("iscurrent") & (F.col("status") == "Active"))
        fields = [a for a, _ in PERSON_FIELDS]
        flagged = flag_matches(merged, customers, fields, fields, "iscustomer")
        cols = ["agencyid", "sk_recorddateid", "sk_updatedateid", "batchid", "iscustomer",
                *dims.PROSPECT_ATTRIBUTES, "marketingnameplate"]
        flagged = flagged.select(*cols)
        if stored is not None:
            flagged = flagged.exceptAll(stored.select(*cols))
        self.store.write(flagged, "prospect", batch)

    def _added(self, table: str, batch: int) -> int:
        """How many rows a batch added to a table; one that replaces an earlier row of its key adds none."""
        key, written = TABLE_KEYS.get(table), self.store.rows_written(table, batch)
        if batch == 1 or not key or not written:
            return self.store.read(table, only=batch).count() if written else 0
        mine = self.store.read(table, only=batch).select(*key)
        known = restrict(self.store.read(table, batch - 1).select(*key), mine, key, size=written)
        keys = mine.withColumn("_known", F.lit(False)).unionByName(known.withColumn("_known", F.lit(True)))
        return keys.groupBy(*key).agg(F.max("_known").alias("_known")).filter(~F.col("_known")).count()

    def _unmatched(self, table: str, batch: int) -> int:
        """How many rows that the batch wrote have a key without a row in its table."""
        rows, size = self.store.read(table, only=batch), self.store.rows_written(table, batch)
        missing = []
        for i, (column, (parent, key)) in enumerate(FACT_KEYS[table].items()):
            # A replaced row has the same key as the one in its place, so all stored rows will do.
            found = self.store.read(parent, batch).select(key)
            if batch > 1:
                # The parent is cut down to this batch's keys first, which needs no shuffle of it.
                found = restrict(found, rows.select(F.col(column).alias(key)), [key], size=size).distinct()
            rows = rows.join(found.select(F.col(key).alias(f"_k{i}")), F.col(column) == F.col(f"_k{i}"), "left")
            missing.append(F.col(column).isNotNull() & F.col(f"_k{i}").isNull())
        return rows.filter(reduce(lambda a, b: a | b, missing)).count()

    def _validation(self, batch: int) -> None:
        """Append the batch's counts, visibility readings and, last, its phase-complete record.

        Row counts continue those of the batch before, so only the batch's own rows are counted.
        """
        w, joined = self.store, {s: t for s, t in LOGGED_TABLES.items() if s.startswith("Fact")}
        if batch == 0:
            counts = [(t, "Row count", 0) for t in LOGGED_TABLES] + [(t, "Row count joined", 0) for t in joined]
            counts += [("DimCustomer", "Inactive customers", 0), ("FactWatches", "Inactive watches", 0)]
        else:
            inactive = {"DimCustomer": ("Inactive customers", F.col("iscurrent") & (F.col("status") == "Inactive")),
                        "FactWatches": ("Inactive watches", F.col("sk_dateid_dateremoved").isNotNull())}
            jobs = {(s, "Row count"): partial(self._added, t, batch) for s, t in LOGGED_TABLES.items()}
            jobs |= {(s, "Row count joined"): partial(self._unmatched, t, batch) for s, t in joined.items()}
            jobs |= {(s, text): self.read(LOGGED_TABLES[s], batch).filter(rule).count
                     for s, (text, rule) in inactive.items()}
            # Many small counts, run side by side; one plan of them all would take longer to make than to run.
            with ThreadPoolExecutor(8) as pool:
                found = dict(zip(jobs, pool.map(lambda job: job(), jobs.values())))
            log = w.read("dimessages", only=batch - 1).filter(
                F.col("messagetext").startswith("Row count") & (F.col("messagetype") == "Validation")).collect()
            before = {(r["messagesource"], r["messagetext"]): int(r["messagedata"]) for r in log}
            for s in LOGGED_TABLES:
                found[s, "Row count"] += before[s, "Row count"]
            for s in joined:
                lacked = before[s, "Row count"] - before[s, "Row count joined"]
                found[s, "Row count joined"] = found[s, "Row count"] - found[s, "Row count joined"] - lacked
            counts = [(s, t, n) for (s, t), n in found.items()]
        rows = self.spark.createDataFrame([(s, t, "Validation", str(n)) for s, t, n in counts]
                                          + [(s, t, "Visibility_1", str(n)) for s, t, n in counts if "Row count" in t],
                                          "messagesource string, messagetext string, messagetype string, messagedata string")
        w.write(_logged(rows, batch), "dimessages", batch, "validation")
        done = self.spark.range(1).select(*[F.lit(None).cast("string").alias(c) for c in ("messagesource", "messagetext")],
                                          F.lit("PCR").alias("messagetype"), F.lit(None).cast("string").alias("messagedata"))
        w.write(_logged(done, batch), "dimessages", batch, "pcr")

    # -- change batches ---------------------------------------------------
    def apply_change_batch(self, batch: int) -> None:
        """Apply change batch ``batch`` (2 or later) to the stored warehouse."""
        if batch < 2:
            raise ValueError("change batches start at 2")
        self.follow_delivery()
        for prior in range(2, batch):
            if not self.store.step_done("validation", prior):
                raise RuntimeError(f"batch {prior} must be applied before batch {batch}")
        b = batch
        self._run("stage", b, lambda: self._stage(b))
        self._run("audit", b, lambda: self._control_totals(b))
        self._run("dimcustomer", b, lambda: self._update_customers(b))
        self._run("dimaccount", b, lambda: self._update_accounts(b))
        self._run("dimtrade", b, lambda: self._update_trades(b))

        def cash():
            rows = self.accepted("cash_transactions", b).distinct()
            self.store.write(update_cash(rows, self.read("accountbalances", b - 1), self.read("dimaccount", b), b,
                                         self.feeds.batch_date(b), self.size(b, "cash_transactions")),
                             "factcashbalances", b)
            written = self.store.read("factcashbalances", only=b)
            self.store.write(written.select("accountid", "cash"), "accountbalances", b)
        self._run("factcashbalances", b, cash)

        def holdings():
            changes = self.accepted("holding_history", b).distinct()
            trades = restrict(self.read("dimtrade", b), changes.select(F.col("hh_t_id").alias("tradeid")), ["tradeid"],
                              size=self.size(b, "holding_history"))
            rows, rejected = facts.fact_holdings(changes, trades, b)
            self.store.write(rows, "factholdings", b)
            self.store.write(as_rejected(rejected, "factholdings", b), "rejected", b, "factholdings")
        self._run("factholdings", b, holdings)
        self._run("factwatches", b, lambda: self._update_watches(b))
        self._run("factmarkethistory", b, lambda: self._update_market(b))
        self._run("prospect", b, lambda: self._prospects(b))

        def bases():
            for table, key in TABLE_KEYS.items():
                self.store.merge_base(table, key, b)
        self._run("bases", b, bases)
        self._run("validation", b, lambda: self._validation(b))

    def rerun_batch(self, batch: int) -> None:
        """Run every step of ``batch`` again, as after a stop; publishes new runs of the same tables."""
        self._force_batch = batch
        try:
            if batch == 1:
                self.historical_load()
            else:
                self.apply_change_batch(batch)
        finally:
            self._force_batch = None

    def fingerprints(self, as_of: int | None = None) -> DataFrame:
        """Row count and an order-independent hash sum per table (log times left out)."""
        frames = []
        for t in COUNTED_TABLES + ["dimessages"]:
            df = self.read(t, as_of).drop("load_batch", "messagedateandtime")
            h = F.xxhash64(*[F.col(c) for c in sorted(df.columns)])
            frames.append(df.agg(F.count(F.lit(1)).alias("rows"),
                                 F.sum(h.cast("decimal(38,0)")).cast("string").alias("fingerprint"))
                          .select(F.lit(t).alias("table_name"), "rows", "fingerprint"))
        return reduce(DataFrame.unionByName, frames)

    def build(self, through: int | None = None) -> "Warehouse":
        """Historical load and change batches up to ``through`` (default: all delivered); finished steps are skipped."""
        self.historical_load()
        for b in range(2, (through or max(self.feeds.batches)) + 1):
            self.apply_change_batch(b)
        return self

    def _update_customers(self, b: int) -> None:
        w = self.store
        snap = dims.prospect_snapshot(self.accepted("prospects", b), b, self.feeds.batch_date_key(b))
        stored = self.read("dimcustomer", b - 1).drop("load_batch")
        rows = update_customers(self.accepted("customer_cdc", b).distinct(), stored, snap, b, self.feeds.batch_date(b),
                                self.size(b, "customer_cdc"))
        w.write(rows, "dimcustomer", b)
        new = self.read("dimcustomer", b).filter(F.col("batchid") == b)
        w.write(dims.customer_alerts(new, b, self.feeds.batch_date(b)), "dimessages", b, "customer_alerts")

    def _update_accounts(self, b: int) -> None:
        rows, rejected = update_accounts(self.accepted("account_cdc", b).distinct(),
                                         self.read("dimaccount", b - 1).drop("load_batch"),
                                         self.read("dimcustomer", b), self.read("dimbroker", b), b,
                                         self.feeds.batch_date(b), self.size(b, "account_cdc", "customer_cdc"))
        self.store.write(rows, "dimaccount", b)
        self.store.write(as_rejected(rejected, "dimaccount", b), "rejected", b, "dimaccount")

    def _update_trades(self, b: int) -> None:
        trades = self.accepted("trades", b).distinct()
        rows, rejected = update_trades(trades, self.read("dimtrade", b - 1).drop("load_batch"),
                                       self.read("dimsecurity", b), self.read("dimaccount", b), b, self.size(b, "trades"))
        self.store.write(rows, "dimtrade", b)
        touched = self.read("dimtrade", b).filter(F.col("load_batch") == b)
        self.store.write(facts.trade_alerts(touched, b), "dimessages", b, "trade_alerts")
        self.store.write(as_rejected(rejected, "dimtrade", b), "rejected", b, "dimtrade")

    def _update_watches(self, b: int) -> None:
        w = self.store
        w.write(self._watch_events(b), "watchevents", b)
        new = self.read("watchevents", b).filter(F.col("load_batch") == b)
        pair = ["w_c_id", "w_s_symb"]
        events = restrict(self.read("watchevents", b), new, pair, size=self.size(b, "watch_history"))
        rows = facts.fact_watches(facts.watch_intervals(events), self.read("dimcustomer", b),
                                  self.read("dimsecurity", b))
        stored = restrict(self.read("factwatches", b - 1).drop("load_batch"), new, pair, size=self.size(b, "watch_history"))
        w.write(rows.exceptAll(stored.select(*rows.columns)), "factwatches", b)

    def _update_market(self, b: int) -> None:
        w = self.store
        w.write(facts.distinct_bars(self.accepted("daily_market", b)).sortWithinPartitions("dm_date"), "marketbars", b)
        stored = self.read("factmarkethistory", b - 1).drop("load_batch")
        rows = update_market(self.read("marketbars", b), b, stored, self.read("dimsecurity", b),
                             self.read("dimcompany", b), self.eps(b),
                             self.size(b, "daily_market"))
        w.write(rows.sortWithinPartitions("dm_date"), "factmarkethistory", b)
        fresh = self.read("factmarkethistory", b).filter((F.col("load_batch") == b) & (F.col("batchid") == b))
        w.write(facts.earnings_alerts(fresh, b), "dimessages", b, "earnings_alerts")


# -- change-batch jobs (pure DataFrame functions) ----------------------------

def merge_prospects(stored: DataFrame, snap: DataFrame, batch: int, key: int) -> DataFrame:
    """Merge a full prospect list into stored rows, one row per agency id.

    Present prospects take the list's attributes and record date; a new or
    changed one (any attribute differs, NULL equal to NULL) also takes the
    batch as its update date and batch id.  Absent prospects keep their row.
    """
    return diff_snapshot(stored, snap.select("agencyid", *dims.PROSPECT_ATTRIBUTES, "marketingnameplate"),
                         "agencyid", dims.PROSPECT_ATTRIBUTES, ["marketingnameplate"],
                         seen={"sk_recorddateid": key}, changed={"sk_updatedateid": key, "batchid": batch})


def customer_change_columns() -> list:
    """Warehouse customer columns from a full-row customer change."""
    phones = dims.phones_from_parts("c_{part}_{n}", ("ctry", "area", "local", "ext"))
    return [
        F.col("c_id").alias("customerid"), F.col("c_tax_id").alias("taxid"),
        cleanse.decode(F.col("c_st_id"), cleanse.STATUS_NAMES).alias("status"),
        F.col("c_l_name").alias("lastname"), F.col("c_f_name").alias("firstname"),
        F.col("c_m_name").alias("middleinitial"), cleanse.gender(F.col("c_gndr")).alias("gender"),
        F.col("c_tier").alias("tier"), F.col("c_dob").alias("dob"),
        F.col("c_adline1").alias("addressline1"), F.col("c_adline2").alias("addressline2"),
        F.col("c_zipcode").alias("postalcode"), F.col("c_city").alias("city"),
        F.col("c_state_prov").alias("stateprov"), F.col("c_ctry").alias("country"),
        *[v.alias(k) for k, v in phones.items()],
        F.col("c_email_1").alias("email1"), F.col("c_email_2").alias("email2"),
        F.col("c_nat_tx_id").alias("nationaltaxid"), F.col("c_lcl_tx_id").alias("localtaxid"),
    ]


def update_customers(changes: DataFrame, stored: DataFrame, snap: DataFrame, batch: int,
                     batch_date: dt.date, size: int | None = None) -> DataFrame:
    """Closed and new customer versions of one change batch (highest ``cdc_dsn`` per id wins)."""
    last = latest_change(changes, ["c_id"])
    new = last.select(*customer_change_columns(), F.lit(batch).alias("batchid"),
                      F.lit(True).alias("iscurrent"))
    new = dims.enrich_current(new, snap)
    return merge_scd2(stored, new, "customerid", "sk_customerid", batch_date, dims.DIM_CUSTOMER_COLUMNS, size)


def update_accounts(changes: DataFrame, stored: DataFrame, customers: DataFrame, brokers: DataFrame,
                    batch: int, batch_date: dt.date, size: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Closed and new account versions for changed accounts and re-versioned owners.

    ``size`` bounds the number of changed accounts and customers, if known.
    """
    # The batch's own small tables are used several times each, so they are staged.
    last = latest_per_key(changes, ["ca_id"], [F.col("cdc_dsn").desc()])
    reversioned = customers.filter(F.col("batchid") == batch).select("customerid")
    owned = staged(restrict(customers, reversioned, ["customerid"], size=size).select("sk_customerid"), "owners")
    open_accounts = stored.filter(F.col("iscurrent"))
    by_owner = restrict(open_accounts, owned, ["sk_customerid"]).select("accountid")
    touched = staged(last.select(F.col("ca_id").alias("accountid")).unionByName(by_owner).distinct(), "accounts")
    cur = staged(restrict(open_accounts, touched, ["accountid"]), "open-accounts")
    cust_ids = restrict(customers, cur, ["sk_customerid"]).select("sk_customerid", F.col("customerid").alias("_owner"))
    cur = (cur.join(cust_ids, "sk_customerid", "left")
           .join(brokers.select("sk_brokerid", F.col("brokerid").alias("_broker")), "sk_brokerid", "left"))
    touched = touched.withColumnRenamed("accountid", "ca_id")
    base = touched.join(last, "ca_id", "left").join(
        cur.select(F.col("accountid").alias("ca_id"), F.col("accountdesc").alias("_desc"),
                   F.col("taxstatus").alias("_tax"), "_broker", F.col("status").alias("_status"), "_owner"),
        "ca_id", "left")
    has_change = F.col("cdc_dsn").isNotNull()
    values = base.select(
        "ca_id",
        F.when(has_change, F.col("ca_c_id")).otherwise(F.col("_owner")).alias("owner"),
        F.when(has_change, F.col("ca_name")).otherwise(F.col("_desc")).alias("accountdesc"),
        F.when(has_change, F.col("ca_tax_st")).otherwise(F.col("_tax")).alias("taxstatus"),
        F.when(has_change, F.col("ca_b_id")).otherwise(F.col("_broker")).alias("brokerid"),
        F.when(has_change, cleanse.decode(F.col("ca_st_id"), cleanse.STATUS_NAMES))
        .otherwise(F.col("_status")).alias("status"))
    values = staged(values, "account-changes")
    owners = restrict(customers.filter(F.col("iscurrent")), values.select(F.col("owner").alias("customerid")),
                      ["customerid"]).select(F.col("customerid").alias("owner"), "sk_customerid",
                                             F.col("status").alias("_cstatus"))
    values = values.join(owners, "owner", "left").join(
        brokers.filter(F.col("iscurrent")).select("brokerid", "sk_brokerid"), "brokerid", "left")
    values = values.withColumn("status", F.when(F.col("_cstatus") == "Inactive", F.lit("Inactive"))
                               .otherwise(F.col("status")))
    values = staged(values, "account-values")
    ok = F.col("sk_brokerid").isNotNull() & F.col("sk_customerid").isNotNull()
    new = values.filter(ok).select(
        F.col("ca_id").alias("accountid"), "sk_brokerid", "sk_customerid", "status", "accountdesc", "taxstatus",
        F.lit(batch).alias("batchid"))
    rejected = values.filter(~ok).select("ca_id", "owner", "brokerid")
    return merge_scd2(stored, new, "accountid", "sk_accountid", batch_date, dims.DIM_ACCOUNT_COLUMNS), rejected


def update_trades(rows: DataFrame, stored: DataFrame, securities: DataFrame, accounts: DataFrame,
                  batch: int, size: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Upsert one batch of trade changes; creation and dimension keys are frozen.

    Per trade, the batch's rows are reduced in ``cdc_dsn`` order with one
    aggregate: the inserting row, the last row (its values win) and the last
    closing row.  Rows without a number come first, by their time.  Updates
    before the insert of an unknown trade are rejected; stored trades are read
    only for the ids of the batch.
    """
    columns = [c for c in rows.columns if c != "t_id"]
    rows = rows.withColumn("_place", F.struct(F.coalesce("cdc_dsn", F.lit(-1)).alias("number"), "t_dts"))
    stored = restrict(stored, rows.select(F.col("t_id").alias("tradeid")), ["tradeid"], size=size)
    known = stored.select(F.col("tradeid").alias("t_id"), F.lit(True).alias("_known"))
    inserts = rows.filter(F.col("cdc_flag") == "I").groupBy("t_id").agg(F.min("_place").alias("_inserted"))
    rows = rows.join(known, "t_id", "left").join(inserts, "t_id", "left")
    early = F.col("_known").isNull() & (F.col("_inserted").isNull() | (F.col("_place") < F.col("_inserted")))
    unknown = rows.filter(early).select("t_id", F.lit("update of unknown trade").alias("reason"))
    rows = rows.filter(~early).drop("_known", "_inserted")
    agg = rows.groupBy("t_id").agg(
        F.min(F.when(F.col("cdc_flag") == "I", F.col("_place")))["t_dts"].alias("_created"),
        F.max(F.struct("_place", *columns)).alias("_last"),
        F.max(F.when(F.col("t_st_id").isin(*facts.CLOSING_STATUSES), F.col("_place")))["t_dts"].alias("_closed"))
    agg = agg.select("t_id", "_created", "_closed", "_last.*")
    old = stored.select(F.col("tradeid").alias("t_id"), *[F.col(c).alias(f"_o_{c}") for c in
                                                          ("sk_createdateid", "sk_createtimeid", "sk_closedateid",
                                                           "sk_closetimeid", "sk_securityid", "sk_companyid",
                                                           "sk_accountid", "sk_customerid", "sk_brokerid",
                                                           "symbol", "accountid")])
    j = agg.join(old, "t_id", "left")
    exists = F.col("_o_sk_createdateid").isNotNull()
    fresh = current_version_join(j.filter(~exists), securities, "t_s_symb", "symbol",
                                 {"sk_securityid": "sk_securityid", "sk_companyid": "sk_companyid"}, how="left")
    accounts = restrict(accounts, rows.select(F.col("t_ca_id").alias("accountid")), ["accountid"], size=size)
    fresh = current_version_join(fresh, accounts, "t_ca_id", "accountid",
                                 {"sk_accountid": "sk_accountid", "sk_customerid": "sk_customerid",
                                  "sk_brokerid": "sk_brokerid"}, how="left")
    fresh = fresh.withColumns({
        "sk_createdateid": date_key(F.col("_created")), "sk_createtimeid": time_key(F.col("_created")),
        "sk_closedateid": date_key(F.col("_closed")), "sk_closetimeid": time_key(F.col("_closed")),
        "symbol": F.col("t_s_symb"), "accountid": F.col("t_ca_id")})
    upd = j.filter(exists).withColumns({
        **{c: F.col(f"_o_{c}") for c in ("sk_createdateid", "sk_createtimeid", "sk_securityid", "sk_companyid",
                                         "sk_accountid", "sk_customerid", "sk_brokerid", "symbol", "accountid")},
        "sk_closedateid": F.coalesce(date_key(F.col("_closed")), F.col("_o_sk_closedateid")),
        "sk_closetimeid": F.when(F.col("_closed").isNotNull(), time_key(F.col("_closed")))
        .otherwise(F.col("_o_sk_closetimeid"))})
    cols = [c for c in facts.DIM_TRADE_COLUMNS]
    values = [F.col("t_id").alias("tradeid"),
              cleanse.decode(F.col("t_st_id"), cleanse.TRADE_STATUS_NAMES).alias("status"),
              *facts.trade_values(batch)]
    shaped = lambda df: df.select(*values, *[c for c in cols if c not in
                                             ("tradeid", "status", "type", "cashflag", "quantity", "bidprice",
                                              "executedby", "tradeprice", "fee", "commission", "tax", "batchid")],
                                  "symbol", "accountid")
    ok = F.col("sk_securityid").isNotNull() & F.col("sk_accountid").isNotNull()
    out = shaped(fresh.filter(ok)).unionByName(shaped(upd))
    rejected = fresh.filter(~ok).select("t_id", F.lit("unresolved keys").alias("reason")).unionByName(unknown)
    return out.select(*cols, "symbol", "accountid"), rejected


def latest_balances(balances: DataFrame) -> DataFrame:
    """The last balance of each account, which the next batch carries on."""
    return balances.groupBy("accountid").agg(F.max_by("cash", "sk_dateid").alias("cash"))


def update_cash(rows: DataFrame, stored: DataFrame, accounts: DataFrame, batch: int,
                batch_date: dt.date, size: int | None = None) -> DataFrame:
    """One balance per account with activity in the batch, carried from its latest one in ``stored``."""
    sums = rows.groupBy(F.col("ct_ca_id").alias("accountid")).agg(F.sum("ct_amt").alias("_amt"))
    prior = restrict(stored, sums, ["accountid"], size=size).select("accountid", F.col("cash").alias("_prior"))
    accounts = restrict(accounts, sums, ["accountid"], size=size)
    j = sums.join(prior, "accountid", "left")
    keyed = current_version_join(j, accounts, "accountid", "accountid",
                                 {"sk_accountid": "sk_accountid", "sk_customerid": "sk_customerid"})
    return keyed.select(
        "sk_customerid", "sk_accountid", F.lit(date_key(F.lit(batch_date))).alias("sk_dateid"),
        (F.coalesce(F.col("_prior"), F.lit(0)) + F.col("_amt")).cast("decimal(15,2)").alias("cash"),
        F.lit(batch).alias("batchid"), "accountid", F.lit(batch_date).alias("day"))


def update_market(bars: DataFrame, batch: int, stored: DataFrame, securities: DataFrame, companies: DataFrame,
                  eps: DataFrame, size: int | None = None) -> DataFrame:
    """Market rows of the batch's bars, plus stored rows whose 52-week extremes a late bar changes.

    ``bars`` holds all delivered bars with the batch that loaded them: those
    from before a security's first version have no market row, yet count for
    its extremes.  Only symbols with new bars are touched, and only their bars
    from 363 days before the earliest new one are read.
    """
    new = bars.filter(F.col("load_batch") == batch)
    first = new.groupBy("dm_s_symb").agg(F.min("dm_date").alias("_first"))
    earliest = new.agg(F.min("dm_date")).first()[0] or dt.date.max
    # Literal bounds reach the scan, so files sorted by date skip older row groups.
    before = earliest - dt.timedelta(days=363)
    context = restrict(bars.filter(F.col("dm_date") >= F.lit(before)), first, ["dm_s_symb"], size=size).drop("load_batch")
    ext = rolling_extremes(context.join(first, "dm_s_symb"), ["dm_s_symb"], "dm_date", "dm_high", "dm_low")
    rows = facts.market_rows(ext.filter(F.col("dm_date") >= F.col("_first")).drop("_first"), securities, companies, eps)
    same = restrict(stored.filter(F.col("dm_date") >= F.lit(earliest)), first, ["dm_s_symb"], size=size)
    return rows.exceptAll(same.select(*rows.columns))
