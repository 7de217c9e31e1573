"""Audit checks over a finished warehouse.

Each check returns (check, table_name, violations) rows; ``audit_report``
stacks them.  Row-level checks of one table are folded into one aggregate per
table, so each table is scanned once per check family.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.cleanse import nameplate_tags
from strata.functions.keys import key_to_date, open_end
from strata.plans.control import DATASETS, check_equations, measures, stated_totals
from strata.plans.warehouse import COUNTED_TABLES, FACT_KEYS, LOGGED_TABLES, TABLE_KEYS, Warehouse
from strata.session import scratch_path
from strata.sources.feeds import date_key

REPORT = "check string, table_name string, violations bigint"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _counts(df: DataFrame, table: str, checks: list[tuple[str, Column]]) -> DataFrame:
    """One aggregate over ``df`` counting rows that break each check."""
    agg = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, cond) in enumerate(checks)])
    stacked = F.inline(F.array(*[F.struct(F.lit(name).alias("check"), F.col(f"c{i}").cast("bigint").alias("violations"))
                                 for i, (name, _) in enumerate(checks)]))
    return agg.select(stacked).select("check", F.lit(table).alias("table_name"), "violations")


# Keys that must be unique per table.
UNIQUE_KEYS = {"dimbroker": "brokerid", "dimcompany": "sk_companyid", "dimcustomer": "sk_customerid",
               "dimaccount": "sk_accountid", "dimsecurity": "sk_securityid", "dimtrade": "tradeid",
               "prospect": "agencyid"}


def unique_keys(wh: Warehouse) -> DataFrame:
    return _union([wh.read(t).agg((F.count(F.lit(1)) - F.count_distinct(k)).alias("violations"))
                   .select(F.lit("unique").alias("check"), F.lit(t).alias("table_name"),
                           F.col("violations").cast("bigint"))
                   for t, k in UNIQUE_KEYS.items()])


def company_name_dependency(wh: Warehouse) -> DataFrame:
    names = (wh.read("dimcompany").filter(F.col("name").isNotNull()).groupBy("name")
             .agg(F.count_distinct("companyid").alias("ids")))
    return names.agg(F.count_if(F.col("ids") > 1).cast("bigint").alias("violations")).select(
        F.lit("name determines company").alias("check"), F.lit("dimcompany").alias("table_name"), "violations")


# Versioned dimensions: (natural key, surrogate key).
SCD_TABLES = {"dimcompany": ("companyid", "sk_companyid"), "dimcustomer": ("customerid", "sk_customerid"),
              "dimaccount": ("accountid", "sk_accountid"), "dimsecurity": ("symbol", "sk_securityid")}


def scd_dimensions(wh: Warehouse) -> DataFrame:
    frames = []
    for table, (nk, sk) in SCD_TABLES.items():
        d = wh.read(table)
        w = Window.partitionBy(nk).orderBy("effectivedate", sk)
        d = d.withColumns({
            "_next": F.lead("effectivedate").over(w),
            "_prev_end": F.max("enddate").over(w.rowsBetween(Window.unboundedPreceding, -1)),
        })
        is_open = F.col("enddate") == open_end()
        row_checks = _counts(d, table, [
            ("chain", F.when(F.col("_next").isNotNull(), F.col("enddate") != F.col("_next")).otherwise(~is_open)),
            ("overlap", F.col("effectivedate") < F.col("_prev_end")),
            ("consolidated", F.col("effectivedate") == F.col("enddate")),
            ("current", ~F.col("iscurrent").eqNullSafe(is_open)),
        ])
        opened = (d.groupBy(nk).agg(F.count_if(is_open).alias("n"))
                  .agg(F.count_if(F.col("n") != 1).cast("bigint").alias("violations"))
                  .select(F.lit("open").alias("check"), F.lit(table).alias("table_name"), "violations"))
        frames += [row_checks, opened]
    return _union(frames)


def batch_coverage(wh: Warehouse) -> DataFrame:
    return _union([wh.read(t).agg(F.count_distinct("batchid").alias("batches"),
                                  F.max("batchid").cast("int").alias("max_batch"))
                   .select(F.lit(t).alias("table_name"), "batches", "max_batch") for t in COUNTED_TABLES])


# Batches that must have left rows in each table: all delivered ones, only the first, or also the count before it.
EVERY_BATCH = ["dimcustomer", "dimaccount", "dimtrade", "factcashbalances", "factholdings", "factwatches",
               "factmarkethistory", "prospect", "audit"]
FIRST_BATCH = ["dimcompany", "dimsecurity"]
#: Codes of dimensions that a delivered list must hold: (check, table, column, list, its column).
LISTED_CODES = [("national tax", "dimcustomer", "nationaltaxid", "taxrate", "tx_id"),
                ("local tax", "dimcustomer", "localtaxid", "taxrate", "tx_id"),
                ("industry", "dimcompany", "industryid", "industry", "in_id")]


def against_deliveries(wh: Warehouse) -> DataFrame:
    """What the warehouse lacks or has beyond its deliveries: batches, years and listed codes.

    ``batches`` counts expected batch ids that no row carries and ids that were
    not expected; ``phase complete`` does so for the log's closing records.
    ``years`` counts financial records from outside the first delivery's years.
    The others count rows whose code is missing or not in its list.
    """
    delivered = wh.feeds.batches
    expected = ({t: delivered for t in EVERY_BATCH} | {t: delivered[:1] for t in FIRST_BATCH}
                | {"dimessages": [0, *delivered]})

    def batches(check: str, table: str, rows: DataFrame) -> DataFrame:
        wanted = F.array(*[F.lit(b) for b in expected[table]])
        found = F.collect_set(F.col("batchid").cast("int"))  # As many as there are deliveries.
        return rows.agg(found.alias("found")).select(
            F.lit(check).alias("check"), F.lit(table).alias("table_name"),
            (F.size(F.array_except(wanted, "found")) + F.size(F.array_except("found", wanted))).cast("bigint").alias("violations"))

    log = wh.read("dimessages")
    frames = [batches("batches", t, wh.read(t)) for t in expected]
    frames.append(batches("phase complete", "dimessages", log.filter(F.col("messagetype") == "PCR")))
    first, last = (day.year for day in wh.feeds.windows[delivered[0]])
    frames.append(_counts(wh.read("financial"), "financial", [("years", ~F.col("fi_year").between(first, last))]))
    for check, table, column, codes, code in LISTED_CODES:
        known = wh.read(codes).select(F.trim(code).alias("_code")).distinct()
        unlisted = wh.read(table).join(known, F.trim(column) == F.col("_code"), "left_anti")
        frames.append(unlisted.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(check).alias("check"), F.lit(table).alias("table_name"), "violations"))
    return _union(frames)


# Date key checked against the writing batch's window, and whether the upper bound applies.
WINDOW_DATES = {"dimtrade": ("sk_createdateid", True), "factcashbalances": ("sk_dateid", True),
                "factholdings": ("sk_dateid", True), "factwatches": ("sk_dateid_dateplaced", True),
                "factmarkethistory": ("sk_dateid", True), "prospect": ("sk_updatedateid", False)}


def batch_windows(wh: Warehouse) -> DataFrame:
    """Fact dates outside the days that the writing batch covers."""
    days = wh.feeds.windows

    def bound(side: int) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for b, w in days.items() for x in (b, date_key(w[side]))]),
                            F.col("batchid").cast("int"))

    lo, hi = bound(0), bound(1)
    frames = []
    for table, (col, upper) in WINDOW_DATES.items():
        d = F.col(col)
        bad = (d < lo) | (d > hi) if upper else (d < lo)
        frames.append(_counts(wh.read(table), table, [("batch window", bad)]))
    return _union(frames)


# Allowed values per table and column.
DOMAINS = {
    "dimcustomer": {"status": ["Active", "Inactive"], "gender": ["F", "M", "U"], "tier": [1, 2, 3],
                    "country": ["Canada", "United States of America"]},
    "dimaccount": {"status": ["Active", "Inactive"], "taxstatus": [0, 1, 2]},
    "dimcompany": {"status": ["Active", "Inactive"]},
    "dimsecurity": {"status": ["Active", "Inactive"], "exchangeid": ["AMEX", "NASDAQ", "NYSE", "PCX"],
                    "issue": ["COMMON", "PREF_A", "PREF_B", "PREF_C", "PREF_D"]},
    "dimtrade": {"status": ["Active", "Canceled", "Completed", "Pending", "Submitted"],
                 "type": ["Limit Buy", "Limit Sell", "Market Buy", "Market Sell", "Stop Loss"]},
}


def domains(wh: Warehouse) -> DataFrame:
    return _union([_counts(wh.read(t), t, [(c, ~F.col(c).isin(*vals)) for c, vals in cols.items()])
                   for t, cols in DOMAINS.items()])


# LIKE patterns of customer identifiers and contacts.
PHONE_PATTERNS = ["___-____%", "(___) ___-____%", "+1 (___) ___-____%"]
EMAIL_PATTERN = "_%.%@%.%"
TAXID_PATTERN = "___-__-____"


def formats(wh: Warehouse) -> DataFrame:
    def none_of(c: str, pats: list[str]) -> Column:
        return ~reduce(lambda a, b: a | b, [F.col(c).like(p) for p in pats])
    return _counts(wh.read("dimcustomer"), "dimcustomer", [
        ("taxid", none_of("taxid", [TAXID_PATTERN])),
        *[(f"phone{n}", none_of(f"phone{n}", PHONE_PATTERNS)) for n in (1, 2, 3)],
        ("email1", none_of("email1", [EMAIL_PATTERN])),
        ("email2", none_of("email2", [EMAIL_PATTERN]) & (F.col("email2") != "")),
    ])


# Surrogate-key references between dimensions, and of facts: (child table, column, parent table, parent column).
DIMENSION_REFERENCES = [
    ("dimsecurity", "sk_companyid", "dimcompany", "sk_companyid"),
    ("financial", "sk_companyid", "dimcompany", "sk_companyid"),
    ("dimaccount", "sk_customerid", "dimcustomer", "sk_customerid"),
    ("dimaccount", "sk_brokerid", "dimbroker", "sk_brokerid"),
]
FACT_REFERENCES = [("dimtrade", "sk_accountid"), ("dimtrade", "sk_securityid"), ("factholdings", "currenttradeid"),
                   ("factcashbalances", "sk_accountid"), ("factwatches", "sk_customerid"),
                   ("factmarkethistory", "sk_securityid")]

# Facts whose keys must be valid on their own date: table -> (date key, keys, start bound only).
TEMPORAL = {
    "dimtrade": ("sk_createdateid",
                 ["sk_accountid", "sk_customerid", "sk_securityid", "sk_companyid", "sk_brokerid"], False),
    "factcashbalances": ("sk_dateid", ["sk_accountid", "sk_customerid"], False),
    "factholdings": ("sk_dateid", ["sk_accountid", "sk_customerid", "sk_securityid"], True),
    "factwatches": ("sk_dateid_dateplaced", ["sk_customerid", "sk_securityid"], False),
    "factmarkethistory": ("sk_dateid", ["sk_securityid", "sk_companyid"], False),
}


def fact_checks(wh: Warehouse) -> DataFrame:
    """All checks that join facts to their dimensions, in one pass per fact table.

    Returns (kind, column, table_name, batchid, violations): ``missing`` and
    ``out of date`` keys per column, and ``joined``, rows that lose a match.
    """
    frames = []
    for table, keys in FACT_KEYS.items():
        rows, checks, missing = wh.read(table), [], []
        day_column, dated, start_only = TEMPORAL[table]
        day = key_to_date(F.col(day_column))
        for i, (column, (parent, key)) in enumerate(keys.items()):
            own = wh.read(parent)
            kept = [F.col(key).alias(f"_k{i}")]
            if column in dated:
                kept += [F.col("effectivedate").alias(f"_e{i}"), F.col("enddate").alias(f"_n{i}")]
            rows = rows.join(own.select(*kept), F.col(column) == F.col(f"_k{i}"), "left")
            lost = F.col(column).isNotNull() & F.col(f"_k{i}").isNull()
            missing.append(lost)
            checks.append(("missing", column, lost))
            if column in dated:
                early_or_late = F.col(f"_e{i}") > day
                if not start_only:
                    early_or_late = early_or_late | (F.col(f"_n{i}") < day)
                checks.append(("out of date", column, F.col(column).isNotNull() & (lost | early_or_late)))
        checks.append(("joined", "", reduce(lambda a, b: a | b, missing)))
        counted = rows.groupBy(F.col("batchid").cast("int").alias("batchid")).agg(
            *[F.count_if(rule).cast("bigint").alias(f"c{i}") for i, (_, _, rule) in enumerate(checks)])
        frames.append(counted.select("batchid", F.inline(F.array(*[
            F.struct(F.lit(kind).alias("kind"), F.lit(column).alias("column"), F.col(f"c{i}").alias("violations"))
            for i, (kind, column, _) in enumerate(checks)])))
            .select("kind", "column", F.lit(table).alias("table_name"), "batchid", "violations"))
        # An empty fact table still has its checks.
        names = [(kind, column, table, None, 0) for kind, column, _ in checks if column]
        frames.append(wh.spark.createDataFrame(names, frames[-1].schema))
    return _union(frames)


def _per_column(found: DataFrame, kind: str, name: Column) -> DataFrame:
    return (found.filter(F.col("kind") == kind).groupBy(name.alias("check"), "table_name")
            .agg(F.sum("violations").alias("violations")))


def references(wh: Warehouse, found: DataFrame | None = None) -> DataFrame:
    """Rows whose surrogate key finds no parent row."""
    frames = []
    for child, col, parent, pcol in DIMENSION_REFERENCES:
        orphans = (wh.read(child).filter(F.col(col).isNotNull())
                   .join(wh.read(parent).select(F.col(pcol).alias("_p")), F.col(col) == F.col("_p"), "left_anti"))
        frames.append(orphans.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(f"{child}.{col} -> {parent}").alias("check"), F.lit(child).alias("table_name"), "violations"))
    names = {}
    for child, col in FACT_REFERENCES:
        parent, pcol = FACT_KEYS[child][col]
        names[f"{child}.{col}"] = f"{child}.{col} -> {parent}" + (f".{pcol}" if pcol != col else "")
    key = F.concat_ws(".", "table_name", "column")
    facts = (found if found is not None else fact_checks(wh)).filter(key.isin(*names))
    return _union([*frames, _per_column(facts, "missing", F.element_at(
        F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), key))])


# Child versions that must lie inside their parent version.
CONTAINMENT = [("account in customer", "dimaccount", "sk_customerid", "dimcustomer"),
               ("account in broker", "dimaccount", "sk_brokerid", "dimbroker"),
               ("security in company", "dimsecurity", "sk_companyid", "dimcompany")]


def version_containment(wh: Warehouse) -> DataFrame:
    frames = []
    for name, child, sk, parent in CONTAINMENT:
        p = wh.read(parent).select(F.col(sk).alias("_pk"), F.col("effectivedate").alias("_pe"),
                                   F.col("enddate").alias("_pn"))
        j = wh.read(child).join(p, F.col(sk) == F.col("_pk"), "left")
        bad = (F.col("_pk").isNull() | (F.col("effectivedate") < F.col("_pe")) | (F.col("enddate") > F.col("_pn")))
        frames.append(_counts(j, child, [(name, bad)]))
    return _union(frames)


def temporal_references(wh: Warehouse, found: DataFrame | None = None) -> DataFrame:
    """Fact keys pointing to versions not valid on the fact's own date."""
    return _per_column(found if found is not None else fact_checks(wh), "out of date",
                       F.concat_ws(".", "table_name", "column"))


def row_invariants(wh: Warehouse) -> DataFrame:
    p = wh.read("prospect")
    fin = wh.read("financial")
    mh = wh.read("factmarkethistory")
    qs = F.col("fi_qtr_start_date")
    return _union([
        _counts(p, "prospect", [("record after update", F.col("sk_recorddateid") < F.col("sk_updatedateid"))]),
        _counts(fin, "financial", [
            ("quarter start", ~((F.dayofmonth(qs) == 1) & F.month(qs).isin(1, 4, 7, 10) & (F.year(qs) == F.col("fi_year")))),
            ("eps", F.abs(F.col("fi_basic_eps") - F.try_divide(F.col("fi_net_earn"), F.col("fi_out_basic"))) > 0.4),
            ("margin", (F.col("fi_revenue") != 0)
             & (F.abs(F.col("fi_margin") - F.try_divide(F.col("fi_net_earn"), F.col("fi_revenue"))) > 0.4)),
        ]),
        _counts(mh, "factmarkethistory", [("price band", ~(
            (F.col("fiftytwoweeklow") <= F.col("daylow")) & (F.col("daylow") <= F.col("closeprice"))
            & (F.col("closeprice") <= F.col("dayhigh")) & (F.col("dayhigh") <= F.col("fiftytwoweekhigh"))))]),
    ])


def segments(wh: Warehouse) -> DataFrame:
    p = wh.read("prospect")
    tags = [t for t, _ in nameplate_tags()]
    parts = F.split(F.coalesce(F.col("marketingnameplate"), F.lit("")), r"\+")
    missing = reduce(lambda a, b: a | b,
                     [F.coalesce(cond, F.lit(False)) & ~F.array_contains(parts, tag) for tag, cond in nameplate_tags()])
    # A legal nameplate is the ordered subsequence of tags it contains, without repeats.
    ordered = F.concat_ws("+", *[F.when(F.array_contains(parts, t), F.lit(t)) for t in tags])
    bad_form = F.col("marketingnameplate").isNotNull() & (
        (ordered != F.col("marketingnameplate")) | (F.size(parts) != F.size(F.array_distinct(parts))))
    return _counts(p, "prospect", [("nameplate", missing | bad_form)])


def enrichment(wh: Warehouse) -> DataFrame:
    c = wh.read("dimcustomer").filter(F.col("iscurrent") & F.col("agencyid").isNotNull())
    p = wh.read("prospect").select(F.col("agencyid").alias("_a"), F.col("creditrating").alias("_cr"),
                                   F.col("networth").alias("_nw"), F.col("marketingnameplate").alias("_mp"))
    j = c.join(p, F.col("agencyid") == F.col("_a"), "left")
    bad = (F.col("_a").isNull() | ~F.col("creditrating").eqNullSafe(F.col("_cr"))
           | ~F.col("networth").eqNullSafe(F.col("_nw")) | ~F.col("marketingnameplate").eqNullSafe(F.col("_mp")))
    return _counts(j, "dimcustomer", [("prospect enrichment", bad)])


def status_cascade(wh: Warehouse) -> DataFrame:
    cust = wh.read("dimcustomer")
    owner = cust.select(F.col("sk_customerid").alias("_sk"), F.col("customerid").alias("_cid"))
    inactive = cust.filter(F.col("iscurrent") & (F.col("status") == "Inactive")).select(F.col("customerid").alias("_ic"))
    acc = (wh.read("dimaccount").filter(F.col("iscurrent") & (F.col("status") == "Active"))
           .join(owner, F.col("sk_customerid") == F.col("_sk")).join(inactive, F.col("_cid") == F.col("_ic"), "left_semi"))
    return acc.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("inactive customer accounts").alias("check"), F.lit("dimaccount").alias("table_name"), "violations")


def joined_counts(wh: Warehouse, found: DataFrame | None = None) -> DataFrame:
    """Fact rows per batch that a join with all dimensions would lose."""
    return (found if found is not None else fact_checks(wh)).filter(F.col("kind") == "joined").select(
        "table_name", "batchid", "violations")


def validation_log(wh: Warehouse) -> DataFrame:
    """Row counts written to the message log: (table_name, metric, batchid, rowcount)."""
    names = {s: t for s, t in LOGGED_TABLES.items() if t in COUNTED_TABLES}
    table = F.element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), F.col("messagesource"))
    m = wh.read("dimessages").filter((F.col("messagetype") == "Validation") & F.col("messagesource").isin(*names)
                                     & (F.col("messagetext") != "Row count joined"))
    return m.select(F.when(F.col("messagetext") == "Row count", table).alias("table_name"),
                    F.col("messagetext").alias("metric"), F.col("batchid").cast("int"),
                    F.col("messagedata").cast("bigint").alias("rowcount"))


# Message sources whose alerts a batch may log.
ALERT_SOURCES = ["DimCompany", "DimCustomer", "DimTrade", "FactMarketHistory"]


def log_completeness(wh: Warehouse) -> DataFrame:
    """What each batch's log and control totals lack, by kind.

    Checks every table's row count, the phase-complete record (one, the last
    message), the visibility readings, unknown alert sources, zero counts
    before the first batch, and a control total for every data set.
    """
    m = wh.read("dimessages")
    kind, text = F.col("messagetype"), F.col("messagetext")
    counts = (kind == "Validation") & (text == "Row count")
    per = m.groupBy("batchid").agg(
        F.count_distinct(F.when(counts, F.col("messagesource"))).alias("counted"),
        F.count_if(kind == "PCR").alias("records"),
        F.max(F.when(kind == "PCR", F.col("messagedateandtime"))).alias("finished"),
        F.max("messagedateandtime").alias("latest"),
        F.count_if((kind == "Validation") & text.startswith("Row count")).alias("validated"),
        F.count_if(kind == "Visibility_1").alias("visible"),
        F.count_if((kind == "Alert") & ~F.col("messagesource").isin(*ALERT_SOURCES)).alias("strangers"),
        F.count_if((kind == "Validation") & (F.col("messagedata") != "0")).alias("nonzero"))
    checks = {
        "tables counted": F.lit(len(LOGGED_TABLES)) - F.col("counted"),
        "phase-complete record": F.abs(F.col("records") - 1) + (F.col("finished") < F.col("latest")).cast("int"),
        "visibility readings": F.abs(F.col("validated") - F.col("visible")),
        "alert sources": F.col("strangers"),
        "zero before the first batch": F.when(F.col("batchid") == 0, F.col("nonzero")).otherwise(0),
    }
    logged = per.select(F.col("batchid").cast("int").alias("batchid"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("check"), F.coalesce(rule.cast("bigint"), F.lit(1)).alias("violations"))
        for name, rule in checks.items()])))
    stated = wh.read("audit").agg(F.collect_set("dataset").alias("have")).select(
        F.lit(None).cast("int").alias("batchid"), F.lit("control data sets").alias("check"),
        F.size(F.array_except(F.array(*map(F.lit, DATASETS)), "have")).cast("bigint").alias("violations"))
    return logged.unionByName(stated).select("check", F.lit("dimessages").alias("table_name"), "batchid", "violations")


def counts_monotonic(wh: Warehouse) -> DataFrame:
    """Logged row counts that fall from one reading to the next."""
    v = wh.read("dimessages").filter(F.col("messagetext") == "Row count")
    reading = F.struct("batchid", (F.col("messagetype") != "Validation").alias("later"))
    w = Window.partitionBy("messagesource").orderBy(reading)
    count = F.col("messagedata").cast("bigint")
    falls = v.withColumn("_fell", count < F.lag(count).over(w)).groupBy("messagesource").agg(
        F.count_if("_fell").cast("bigint").alias("violations"))
    return falls.select(F.lit("counts never fall").alias("check"), F.lower("messagesource").alias("table_name"),
                        "violations")


def control_total_equations(wh: Warehouse) -> DataFrame:
    """Warehouse and alert counts against the sender's control totals, per equation and batch."""
    found = measures(wh.read("dimessages"), {t: wh.read(t) for t in ("dimcustomer", "dimaccount")}, wh.read("dimtrade"))
    batches = sorted({b for name, b in found if name == "count of DimTrade" and b > 0})
    rows = check_equations(found, stated_totals(wh.read("audit")), batches)
    return wh.spark.createDataFrame(rows, "equation string, batchid int, actual bigint, expected bigint, ok boolean")


def control_totals(wh: Warehouse) -> DataFrame:
    """The control-total equations as audit checks."""
    return control_total_equations(wh).select(
        F.col("equation").alias("check"), F.lit("audit").alias("table_name"), "batchid", "expected", "actual",
        (~F.col("ok")).cast("bigint").alias("violations"))


# Control attributes of the alert counts.
ALERT_ATTRIBUTES = {"C_DOB_TO": "DOB out of range", "C_TIER_INV": "Invalid customer tier",
                    "T_InvalidCommision": "Invalid trade commission", "T_InvalidCharge": "Invalid trade fee"}


def alert_counts(wh: Warehouse) -> DataFrame:
    """Birth-date, tier, commission and fee alerts against their control totals."""
    return (control_totals(wh).filter(F.col("check").isin(*ALERT_ATTRIBUTES))
            .withColumn("check", F.element_at(F.create_map(*[F.lit(x) for p in ALERT_ATTRIBUTES.items() for x in p]),
                                              F.col("check"))))


def audit_report(wh: Warehouse) -> DataFrame:
    """Every check as one line with its result, plus the number of checks that passed."""
    path = scratch_path(wh.spark, "fact-checks")
    fact_checks(wh).write.parquet(path)
    found = wh.spark.read.parquet(path)
    plain = _union([f(wh) for f in (unique_keys, company_name_dependency, scd_dimensions, batch_windows, domains,
                                    formats, version_containment, row_invariants, segments, enrichment,
                                    status_cascade, counts_monotonic)] + [references(wh, found), temporal_references(wh, found), against_deliveries(wh)])
    plain = plain.withColumn("batchid", F.lit(None).cast("int"))
    beyond = F.coalesce(F.col("max_batch") > max(wh.feeds.batches), F.lit(False))
    covered = batch_coverage(wh).select(F.lit("batch coverage").alias("check"), "table_name",
                                        F.col("max_batch").alias("batchid"), beyond.cast("bigint").alias("violations"))
    per_batch = _union([
        joined_counts(wh, found).select(F.lit("joined count").alias("check"), "table_name", "batchid", "violations"),
        log_completeness(wh), covered, control_totals(wh).select("check", "table_name", "batchid", "violations"),
    ])
    rows = plain.unionByName(per_batch).withColumn(
        "result", F.when(F.col("violations") == 0, F.lit("OK")).otherwise(F.lit("Not OK")))
    passed = F.count_if(F.col("result") == "OK").over(Window.partitionBy(F.lit(1)))
    return rows.withColumn("passed", passed).orderBy("table_name", "check", "batchid")


def growth_by_batch(wh: Warehouse) -> DataFrame:
    """Rows each load batch wrote per table: new keys and rows replacing an earlier row of their key.

    Tables without a replacement key (append-only) count every row as new.
    """
    frames = []
    for t in COUNTED_TABLES:
        rows = wh.store.read(t)
        key = TABLE_KEYS.get(t)
        if key:
            first = rows.groupBy(*key).agg(F.min("load_batch").alias("_first"))
            rows = rows.join(first, key).withColumn("_replaces", F.col("load_batch") > F.col("_first"))
        else:
            rows = rows.withColumn("_replaces", F.lit(False))
        frames.append(rows.groupBy(F.col("load_batch").cast("int").alias("load_batch"))
                      .agg(F.count(F.lit(1)).alias("rows_written"),
                           F.count_if(~F.col("_replaces")).alias("rows_new"),
                           F.count_if(F.col("_replaces")).alias("rows_replacing"))
                      .select(F.lit(t).alias("table_name"), "load_batch", "rows_written", "rows_new",
                              "rows_replacing"))
    return _union(frames)
