"""Every audit check finds the fault that the test plants in a finished warehouse."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from strata.plans import audit
from strata.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, data_root):
    return Warehouse.for_folder(spark, str(data_root / "sf0.001")).build()


def planted(wh, table, change):
    """The warehouse with one table changed."""
    def read(name, *args, **kw):
        rows = wh.read(name, *args, **kw)
        return change(rows) if name == table else rows
    return SimpleNamespace(read=read, spark=wh.spark, feeds=wh.feeds, store=wh.store)


def one(where="true", **values):
    """Change a single row: the first one, by all its values, that satisfies ``where``."""
    def change(rows):
        key = F.struct(*[c for c in rows.columns if c != "load_batch"])
        first = rows.filter(where).agg(F.min(F.xxhash64(key)).alias("h")).first()["h"]
        return rows.withColumn("_one", F.xxhash64(key) == first).withColumns(
            {c: F.when(F.col("_one"), F.lit(v).cast(rows.schema[c].dataType)).otherwise(F.col(c)) for c, v in values.items()}
        ).drop("_one")
    return change


def twice(rows):
    return rows.unionByName(rows.limit(1))


CASES = [
    (audit.unique_keys, "dimbroker", twice, "unique", 1),
    (audit.company_name_dependency, "dimcompany", lambda r: r.withColumn("name", F.lit("One Name")), None, 1),
    (audit.scd_dimensions, "dimcustomer", one("not iscurrent", iscurrent=True), "current", 1),
    (audit.batch_windows, "factcashbalances", one("batchid = 1", sk_dateid=20300101), None, 1),
    (audit.against_deliveries, "factholdings", lambda r: r.filter("batchid <> 2"), "batches", 1),
    (audit.against_deliveries, "dimcompany", one(batchid=9), "batches", 1),
    (audit.against_deliveries, "dimessages", lambda r: r.filter("messagetype <> 'PCR' or batchid <> 0"), "phase complete", 1),
    (audit.against_deliveries, "financial", one("fi_year = 2016", fi_year=2020), "years", 1),
    (audit.against_deliveries, "dimcustomer", one("nationaltaxid is not null", nationaltaxid="NONE"), "national tax", 1),
    (audit.against_deliveries, "taxrate", lambda r: r.limit(0), "local tax", None),
    (audit.against_deliveries, "industry", lambda r: r.limit(0), "industry", None),
    (audit.domains, "dimcustomer", one("gender = 'F'", gender="X"), "gender", 1),
    (audit.formats, "dimcustomer", one("taxid like '___-__-____'", taxid="none"), "taxid", 1),
    (audit.references, "dimaccount", one(sk_brokerid=-1), "dimaccount.sk_brokerid -> dimbroker", 1),
    (audit.references, "dimtrade", one(sk_accountid=-1), "dimtrade.sk_accountid -> dimaccount", 1),
    (audit.version_containment, "dimaccount", one(effectivedate="1900-01-01"), "account in customer", 1),
    (audit.temporal_references, "factwatches", one(sk_dateid_dateplaced=19500101), "factwatches.sk_customerid", 1),
    (audit.joined_counts, "factholdings", one("batchid = 1", sk_customerid=-5), None, 1),
    (audit.row_invariants, "prospect", one(sk_recorddateid=1), "record after update", 1),
    (audit.row_invariants, "factmarkethistory", one("closeprice between daylow and dayhigh", closeprice=999999), "price band", 1),
    (audit.segments, "prospect", one(marketingnameplate="Bogus"), None, 1),
    (audit.enrichment, "dimcustomer", one("iscurrent and agencyid is not null", creditrating=-1), None, 1),
    (audit.status_cascade, "dimaccount", one("not iscurrent", sk_customerid=-1), None, 0),
    (audit.log_completeness, "dimessages", lambda r: r.filter("messagetype <> 'PCR' or batchid <> 1"), "phase-complete record", 1),
    (audit.log_completeness, "dimessages", lambda r: r.filter("messagesource <> 'TaxRate' or batchid <> 2 or "
                                                              "messagetype <> 'Validation'"), "tables counted", 1),
    (audit.log_completeness, "audit", lambda r: r.filter("dataset <> 'DimTrade'"), "control data sets", 1),
    (audit.counts_monotonic, "dimessages", one("messagesource = 'DimTrade' and messagetext = 'Row count' and batchid = 3 "
                                               "and messagetype = 'Visibility_1'", messagedata="1"), None, 1),
]


def violations(check, wh, name):
    rows = check(wh)
    if name and "check" in rows.columns:
        rows = rows.filter(F.col("check") == name)
    return rows.agg(F.sum("violations")).first()[0] or 0


@pytest.mark.parametrize("check,table,change,name,more", CASES, ids=[f"{c[0].__name__}-{c[1]}-{i}" for i, c in enumerate(CASES)])
def test_planted_fault_is_found(wh, check, table, change, name, more):
    before, after = violations(check, wh, name), violations(check, planted(wh, table, change), name)
    if check is audit.company_name_dependency:
        assert after == 1
    elif more is None:  # No code is listed any more.
        assert before < after == wh.read({"local tax": "dimcustomer", "industry": "dimcompany"}[name]).count()
    else:
        assert after - before == more


def test_inactive_owner_with_active_account(wh):
    active = wh.read("dimaccount").filter("iscurrent and status = 'Active'").join(
        wh.read("dimcustomer").select("sk_customerid", "customerid"), "sk_customerid")
    customer = active.agg(F.min("customerid")).first()[0]
    accounts = active.filter(F.col("customerid") == customer).count()
    faulty = planted(wh, "dimcustomer", lambda r: r.withColumn("status", F.when(
        (F.col("customerid") == customer) & F.col("iscurrent"), F.lit("Inactive")).otherwise(F.col("status"))))
    assert violations(audit.status_cascade, faulty, None) - violations(audit.status_cascade, wh, None) == accounts > 0


def test_alerts_are_compared_with_their_control_totals(wh):
    rows = {(r.check, r.batchid): (r.expected, r.actual) for r in audit.alert_counts(wh).collect()}
    assert {c for c, _ in rows} == set(audit.ALERT_ATTRIBUTES.values())
    assert all(expected is not None for expected, _ in rows.values())
    more = planted(wh, "audit", lambda r: r.withColumn("value", F.when(
        F.col("attribute") == "C_TIER_INV", F.col("value") + 1).otherwise(F.col("value"))))
    changed = {(r.check, r.batchid): r.expected for r in audit.alert_counts(more).collect()}
    assert changed["Invalid customer tier", 1] == rows["Invalid customer tier", 1][0] + 1


def test_message_log_is_complete(wh):
    log = wh.read("dimessages")
    kinds = {(r.batchid, r.messagetype): r.n for r in log.groupBy("batchid", "messagetype").agg(F.count("*").alias("n")).collect()}
    for batch in range(4):
        assert kinds[batch, "PCR"] == 1
        assert kinds[batch, "Validation"] == 18 + 4 + 2 and kinds[batch, "Visibility_1"] == 18 + 4
    counts = {r.messagesource: int(r.messagedata) for r in log.filter(
        "batchid = 3 and messagetext = 'Row count' and messagetype = 'Validation'").collect()}
    assert counts["DimTrade"] == wh.read("dimtrade").count() and counts["StatusType"] == 6 and counts["TradeType"] == 5
    joined = {r.messagesource: int(r.messagedata) for r in log.filter(
        "batchid = 3 and messagetext = 'Row count joined' and messagetype = 'Validation'").collect()}
    lost = {r.table_name: r.n for r in audit.joined_counts(wh).groupBy("table_name").agg(F.sum("violations").alias("n")).collect()}
    for source in ("FactHoldings", "FactCashBalances", "FactWatches", "FactMarketHistory"):
        assert joined[source] == counts[source] - lost.get(source.lower(), 0)
    assert audit.audit_report(wh).filter("check = 'batch coverage'").count() == 12


def test_code_lists_keep_their_names(wh):
    assert {r.in_name for r in wh.read("industry").collect()} == {r.in_name for r in wh.feeds.table("industries").collect()}
    assert wh.read("taxrate").filter("tx_rate is null").count() == 0
