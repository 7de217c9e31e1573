"""Named queries over a delivery folder: each takes (spark, folder) and returns a DataFrame.

Warehouse queries build (or reuse) the warehouse of the folder under the
session's checkpoint folder; finished steps are never recomputed, so running
many queries against one folder builds it once.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.temporal import resolve_alternate_key
from strata.plans import audit, dimensions as dims, facts, positions
from strata.plans.warehouse import StepStop, Warehouse
from strata.session import checkpoint_root, code_tag, path_slug
from strata.sources import contracts, finwire
from strata.sources.actions import flatten_actions
from strata.sources.feeds import Feeds, digest, files_under

MESSAGE_COLUMNS = ["messagedateandtime", "batchid", "messagesource", "messagetext", "messagetype", "messagedata"]
#: Micro-batches that a stream takes at most for what has arrived.
EPOCHS = 4


def _history(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.for_folder(spark, folder).build(1)


def _final(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse after the last delivered batch."""
    return Warehouse.for_folder(spark, folder).build()


def _alerts(wh: Warehouse, source: str, as_of: int = 1) -> DataFrame:
    m = wh.read("dimessages", as_of)
    return m.filter((F.col("messagesource") == source) & (F.col("messagetype") == "Alert")).select(*MESSAGE_COLUMNS)


# -- parsing and staging ------------------------------------------------------

def parse_finwire_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Company records of the fixed-width postings."""
    cols = ["filename", "lineno", "pts", "companyname", "cik", "status", "industryid", "sprating", "foundingdate",
            "addressline1", "addressline2", "postalcode", "city", "stateprovince", "country", "ceoname", "description"]
    return finwire.companies(Feeds(spark, folder).table("finwire")).select(*cols)


def parse_finwire_securities(spark: SparkSession, folder: str) -> DataFrame:
    """Security records of the fixed-width postings."""
    return finwire.securities(Feeds(spark, folder).table("finwire"))


def parse_finwire_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly financial records of the fixed-width postings."""
    return finwire.financials(Feeds(spark, folder).table("finwire"))


def flatten_customer_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Customer-management actions as 36 flat typed columns."""
    return flatten_actions(Feeds(spark, folder).table("customer_actions"))


def validate_customer_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Customer actions breaking the staging contract, with the rules they break."""
    return contracts.validate_customer_actions(Feeds(spark, folder).table("customer_actions"))


def validate_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trade rows breaking the trade contract, with the rules they break."""
    return contracts.validate_trades(Feeds(spark, folder).table("trades"))


def validate_cdc_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows flagged neither I nor U, per change feed."""
    return contracts.validate_cdc_flags(Feeds(spark, folder))


def stage_batch_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, accepted and rejected per feed and batch."""
    return contracts.stage_counts(Feeds(spark, folder))


def repeated_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly repeated rows per feed and batch."""
    return contracts.repeated_rows(Feeds(spark, folder))


def trailing_eps(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing four-quarter EPS per company and quarter with its validity dates."""
    lines = Feeds(spark, folder).table("finwire")
    fin = resolve_alternate_key(finwire.financials(lines), "conameorcik",
                                dims.issuer_aliases(finwire.companies(lines)))
    rows = fin.filter(F.col("companyid").isNotNull()).select(
        "companyid", F.col("year").alias("fi_year"), F.col("quarter").alias("fi_qtr"),
        F.col("eps").alias("fi_basic_eps"), F.col("qtrstartdate").alias("fi_qtr_start_date"), "pts")
    return facts.quarterly_eps(rows)


# -- historical warehouse ----------------------------------------------------

def load_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """The stored code lists as (table_name, code, name)."""
    wh = _history(spark, folder)
    return (wh.read("statustype").select(F.lit("statustype").alias("table_name"), F.col("st_id").alias("code"),
                                         F.col("st_name").alias("name"))
            .unionByName(wh.read("tradetype").select(F.lit("tradetype").alias("table_name"),
                                                     F.col("tt_id").alias("code"), F.col("tt_name").alias("name")))
            .unionByName(wh.read("industry").select(F.lit("industry").alias("table_name"),
                                                    F.col("in_id").alias("code"), F.col("in_name").alias("name")))
            .unionByName(wh.read("taxrate").select(F.lit("taxrate").alias("table_name"),
                                                   F.col("tx_id").alias("code"), F.col("tx_name").alias("name"))))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar dimension."""
    return _history(spark, folder).read("dimdate").select(
        "sk_dateid", "datevalue", "datedesc", "calendaryearid", "calendarqtrid", "calendarmonthid", "dayofweeknum")


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """The time-of-day dimension."""
    return _history(spark, folder).read("dimtime").drop("load_batch")


def dim_company(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned companies."""
    return _history(spark, folder).read("dimcompany").select(*dims.DIM_COMPANY_COLUMNS)


def company_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid-rating alerts of company records."""
    return _alerts(_history(spark, folder), "DimCompany")


def dim_broker(spark: SparkSession, folder: str) -> DataFrame:
    """Brokers, one open version each."""
    return _history(spark, folder).read("dimbroker").drop("load_batch")


def dim_security(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned securities following their issuers' versions."""
    return _history(spark, folder).read("dimsecurity").select(*dims.DIM_SECURITY_COLUMNS)


def financial_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly financials attached to company versions."""
    return _history(spark, folder).read("financial").select(*dims.FINANCIAL_COLUMNS)


def prospect_load(spark: SparkSession, folder: str) -> DataFrame:
    """The batch-1 prospect list with dates and nameplates."""
    return _history(spark, folder).read("prospect", 1).select(
        "agencyid", "sk_recorddateid", "sk_updatedateid", "batchid", *dims.PROSPECT_ATTRIBUTES, "marketingnameplate")


def flag_prospect_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-1 prospects flagged when they match a current active customer."""
    return _history(spark, folder).read("prospect", 1).select("agencyid", "iscustomer")


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned customers from the history."""
    return _history(spark, folder).read("dimcustomer", 1).select(*dims.DIM_CUSTOMER_COLUMNS)


def customer_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Tier and birth-date alerts of historical customer versions."""
    return _alerts(_history(spark, folder), "DimCustomer")


def dim_account(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned accounts from the history."""
    return _history(spark, folder).read("dimaccount", 1).select(*dims.DIM_ACCOUNT_COLUMNS)


def dim_trade(spark: SparkSession, folder: str) -> DataFrame:
    """Historical trades with creation and close keys."""
    return _history(spark, folder).read("dimtrade", 1).select(*facts.DIM_TRADE_COLUMNS)


def trade_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Commission and fee alerts of historical trades."""
    return _alerts(_history(spark, folder), "DimTrade")


def fact_cash_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Historical end-of-day cash balances."""
    return _history(spark, folder).read("factcashbalances", 1).select(*facts.CASH_COLUMNS)


def fact_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Historical holding changes on completed trades."""
    return _history(spark, folder).read("factholdings", 1).select(*facts.HOLDING_COLUMNS)


def fact_watches(spark: SparkSession, folder: str) -> DataFrame:
    """Historical watches."""
    return _history(spark, folder).read("factwatches", 1).select(*facts.WATCH_COLUMNS)


def fact_market_history(spark: SparkSession, folder: str) -> DataFrame:
    """Historical daily market history with extremes and ratios."""
    return _history(spark, folder).read("factmarkethistory", 1).select(*facts.MARKET_COLUMNS)


def earnings_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for market-history rows without usable earnings."""
    return _alerts(_history(spark, folder), "FactMarketHistory")


def historical_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the historical load and report its validation counts."""
    return audit.validation_log(_history(spark, folder)).filter(F.col("batchid") <= 1)


# -- change batches ------------------------------------------------------------

def apply_change_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Apply both change batches and report their validation counts."""
    return audit.validation_log(_final(spark, folder)).filter(F.col("batchid") >= 2)


def update_customers(spark: SparkSession, folder: str) -> DataFrame:
    """All customer versions after the change batches."""
    return _final(spark, folder).read("dimcustomer").select(
        "sk_customerid", "customerid", "status", "lastname", "gender", "tier", "phone1", "email1", "agencyid",
        "marketingnameplate", "iscurrent", "batchid", "effectivedate", "enddate")


def update_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """All account versions after the change batches."""
    return _final(spark, folder).read("dimaccount").select(*dims.DIM_ACCOUNT_COLUMNS)


def update_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade after the change batches."""
    return _final(spark, folder).read("dimtrade").select(
        "tradeid", "sk_createdateid", "sk_createtimeid", "sk_closedateid", "sk_closetimeid", "status", "type",
        "sk_securityid", "sk_accountid", "quantity", "tradeprice", "fee", "commission", "batchid")


def update_cash_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Cash balances written by the change batches."""
    return _final(spark, folder).read("factcashbalances").filter(F.col("batchid") >= 2).select(*facts.CASH_COLUMNS)


def update_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Holding changes appended by the change batches."""
    return _final(spark, folder).read("factholdings").filter(F.col("batchid") >= 2).select(*facts.HOLDING_COLUMNS)


def update_watches(spark: SparkSession, folder: str) -> DataFrame:
    """Every watch after the change batches."""
    return _final(spark, folder).read("factwatches").select(*facts.WATCH_COLUMNS)


def update_market_history(spark: SparkSession, folder: str) -> DataFrame:
    """Market history of bars delivered by the change batches."""
    return _final(spark, folder).read("factmarkethistory").filter(F.col("batchid") >= 2).select(*facts.MARKET_COLUMNS)


def update_prospects(spark: SparkSession, folder: str) -> DataFrame:
    """One row per prospect ever seen after the change batches."""
    return _final(spark, folder).read("prospect").select(
        "agencyid", "sk_recorddateid", "sk_updatedateid", "batchid", "lastname", "income", "networth",
        "creditrating", "age", "marketingnameplate")


def reflag_prospect_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Prospect customer flags after the change batches."""
    return _final(spark, folder).read("prospect").select("agencyid", "iscustomer")


def batch_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validation counts per table and batch, as written to the message log."""
    return audit.validation_log(_final(spark, folder))


def message_log(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts, validation counts, visibility readings and phase-complete records."""
    return _final(spark, folder).read("dimessages").select(*MESSAGE_COLUMNS)


def rerun_batch_idempotent(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a build in the middle of the last change batch, restart it, and compare with an uninterrupted build.

    The stopped build runs in its own folder under the checkpoint root; after
    the restart every table must have the same row count and content hash as
    the uninterrupted warehouse (log times left out).
    """
    whole = _final(spark, folder)
    root = f"{checkpoint_root(spark)}/strata-restart/{uuid.uuid4().hex}"
    stopped = Warehouse.for_folder(spark, folder, root=root).stop_after("dimtrade", max(whole.feeds.batches))
    try:
        stopped.build()
    except StepStop:
        pass
    resumed = Warehouse.for_folder(spark, folder, root=root).build()
    a = whole.fingerprints().withColumnsRenamed({"rows": "rows_uninterrupted", "fingerprint": "hash_uninterrupted"})
    b = resumed.fingerprints().withColumnsRenamed({"rows": "rows_restarted", "fingerprint": "hash_restarted"})
    return a.join(b, "table_name", "full").withColumn(
        "same", F.col("rows_uninterrupted").eqNullSafe(F.col("rows_restarted"))
        & F.col("hash_uninterrupted").eqNullSafe(F.col("hash_restarted")))


# -- reports over the finished warehouse ---------------------------------------

def account_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Current share position per holding with its account and symbol."""
    wh = _final(spark, folder)
    feeds = wh.feeds
    hh = feeds.table("holding_history").select("hh_h_t_id", "hh_t_id", "hh_after_qty").distinct()
    done = wh.read("dimtrade").filter(F.col("status") == "Completed").select(
        F.col("tradeid").alias("hh_t_id"), "sk_closedateid", "sk_closetimeid")
    pos = (hh.join(done, "hh_t_id").groupBy("hh_h_t_id")
           .agg(F.max_by("hh_after_qty", F.struct("sk_closedateid", "sk_closetimeid", "hh_t_id")).alias("quantity")))
    opening = (feeds.table("trades").groupBy("t_id")
               .agg(F.max_by(F.struct("t_ca_id", "t_s_symb"), F.struct("batchid", "cdc_dsn")).alias("s")))
    return (pos.filter(F.col("quantity") > 0)
            .join(opening, F.col("hh_h_t_id") == F.col("t_id"), "left")
            .select(F.col("hh_h_t_id").alias("holding_id"), F.col("s.t_ca_id").alias("account_id"),
                    F.col("s.t_s_symb").alias("symbol"), "quantity"))


def trade_volume_by_tier_month(spark: SparkSession, folder: str) -> DataFrame:
    """Completed trades, shares and value per customer tier (at creation) and close month."""
    wh = _final(spark, folder)
    tiers = wh.read("dimcustomer").select(F.col("sk_customerid").alias("_sk"), "tier")
    t = wh.read("dimtrade").filter(F.col("status") == "Completed").join(
        tiers, F.col("sk_customerid") == F.col("_sk"), "left")
    return (t.groupBy("tier", (F.col("sk_closedateid") / 100).cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("trades"), F.sum("quantity").cast("bigint").alias("shares"),
                 F.sum(F.col("tradeprice") * F.col("quantity")).cast("decimal(20,2)").alias("value")))


def account_month_end_values(spark: SparkSession, folder: str) -> DataFrame:
    """Cash and shares of every account at each month end of the history."""
    wh = _final(spark, folder)
    first, last = wh.feeds.windows[1]
    done = wh.read("dimtrade").filter(F.col("status") == "Completed")
    tables = [wh.feeds.table(t) for t in ("cash_transactions", "holding_history", "trades", "daily_market")]
    return positions.month_end_values(*tables[:3], done, tables[3], first, last)


def yearly_realized_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Realized gains and tax per customer and year, earliest bought shares sold first."""
    wh = _final(spark, folder)
    return positions.realized_gains(wh.read("factholdings"), wh.read("dimcustomer"), wh.read("taxrate"))


def holding_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Share positions that their trades don't explain, with what is wrong."""
    feeds = Feeds(spark, folder)
    return positions.holding_breaks(feeds.table("holding_history"), feeds.table("trades"))


# -- streams ---------------------------------------------------------------------

def _stream(spark: SparkSession, folder: str, feed: str, job) -> DataFrame:
    """Run a streaming job over a feed as delivered; a later call takes up where it stopped.

    A feed that is one file is replaced as a whole, so its state belongs to
    that file; a folder of files grows, and its state is kept.  However many
    files wait, they are taken up in at most ``EPOCHS`` micro-batches, since
    each has a fixed cost.
    """
    source = f"{folder.rstrip('/')}/{feed}.parquet"
    files = files_under(spark, source)
    version = "growing"
    if len(files) == 1:
        # Spark streams from folders and patterns; this pattern names the one file.
        source, version = source[:-1] + "[t]", digest(files)[:12]
    base = spark.conf.get("spark.strata.streamRoot", None) or f"{checkpoint_root(spark)}/strata-streams/{code_tag()}"
    return job(spark, source, f"{base}/{path_slug(folder)}/{job.__name__}-{version}",
               files_per_trigger=max(1, math.ceil(len(files) / EPOCHS)))


# -- audit -----------------------------------------------------------------------

def audit_unique_keys(spark, folder):
    """Duplicate keys per warehouse table."""
    return audit.unique_keys(_final(spark, folder))


def audit_company_name_dependency(spark, folder):
    """Company names shared by several company ids."""
    return audit.company_name_dependency(_final(spark, folder))


def audit_scd_dimensions(spark, folder):
    """Gaps, overlaps, open, empty and current-flag errors of version chains."""
    return audit.scd_dimensions(_final(spark, folder))


def audit_batch_coverage(spark, folder):
    """Distinct and highest batch id per table."""
    return audit.batch_coverage(_final(spark, folder))


def audit_against_deliveries(spark, folder):
    """Batches, years and listed codes of the warehouse against what was delivered."""
    return audit.against_deliveries(_final(spark, folder))


def audit_batch_windows(spark, folder):
    """Fact dates outside their batch's window."""
    return audit.batch_windows(_final(spark, folder))


def audit_domains(spark, folder):
    """Values outside the fixed code lists."""
    return audit.domains(_final(spark, folder))


def audit_formats(spark, folder):
    """Customer identifiers and contacts breaking their patterns."""
    return audit.formats(_final(spark, folder))


def audit_references(spark, folder):
    """Surrogate keys without a parent row."""
    return audit.references(_final(spark, folder))


def audit_version_containment(spark, folder):
    """Child versions outside the parent version they point to."""
    return audit.version_containment(_final(spark, folder))


def audit_temporal_references(spark, folder):
    """Fact keys pointing to versions not valid on the fact's date."""
    return audit.temporal_references(_final(spark, folder))


def audit_row_invariants(spark, folder):
    """Per-row invariant breaks of prospects, financials and market history."""
    return audit.row_invariants(_final(spark, folder))


def audit_segments(spark, folder):
    """Prospect nameplates missing an earned tag or out of order."""
    return audit.segments(_final(spark, folder))


def audit_enrichment(spark, folder):
    """Current customers disagreeing with their prospect's attributes."""
    return audit.enrichment(_final(spark, folder))


def audit_status_cascade(spark, folder):
    """Active current accounts of inactive customers."""
    return audit.status_cascade(_final(spark, folder))


def audit_joined_counts(spark, folder):
    """Fact rows losing a dimension match, per table and batch."""
    return audit.joined_counts(_final(spark, folder))


def audit_control_totals(spark, folder):
    """The control-total equations as audit checks."""
    return audit.control_totals(_final(spark, folder))


def control_total_equations(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse and alert counts against the sender's control totals, per equation and batch."""
    return audit.control_total_equations(_final(spark, folder))


def audit_alert_counts(spark, folder):
    """Birth-date, tier, commission and fee alerts against their control totals."""
    return audit.alert_counts(_final(spark, folder))


def audit_log_completeness(spark, folder):
    """What each batch's log and the control totals lack."""
    return audit.log_completeness(_final(spark, folder))


def audit_counts_monotonic(spark, folder):
    """Logged row counts that fall from one reading to the next."""
    return audit.counts_monotonic(_final(spark, folder))


def audit_report(spark, folder):
    """All audit checks with results and the number passed."""
    return audit.audit_report(_final(spark, folder))


def warehouse_growth_by_batch(spark, folder):
    """Rows written per table and load batch, split into new keys and replacements."""
    return audit.growth_by_batch(_final(spark, folder))
