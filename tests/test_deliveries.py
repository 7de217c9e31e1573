"""Warehouses follow their deliveries: own folders, later batches, corrected batches and broken rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans.warehouse import Warehouse
from strata.session import path_slug
from strata.sources.feeds import Feeds
from strata.sources.store import TableStore


class Altered(Feeds):
    """A delivery whose tables a test changes; ``name`` stands for the state of its files."""

    def __init__(self, spark, folder, name="as is", **changes):
        super().__init__(spark, folder)
        self.name, self.changes = name, changes

    def table(self, name):
        rows = super().table(name)
        return self.changes[name](rows) if name in self.changes else rows

    def stamp(self):
        return self.name


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


def prints(wh):
    return {r.table_name: (r.rows, r.fingerprint) for r in wh.fingerprints().collect()}


def test_similar_paths_have_their_own_folders():
    long = "/very/long" * 20
    names = [path_slug(p) for p in ("/data/a-b", "/data/a_b", f"/x{long}/d", f"/y{long}/d", "s3://a/b", "s3://a-b")]
    assert len(set(names)) == len(names) and path_slug("/data/a/") == path_slug("/data/a")


def test_digests_taken_while_staging_show_later_changes(spark, small, tmp_path):
    feeds, store = Altered(spark, small), str(tmp_path / "wh")
    expected = feeds.digests()
    feeds.digests = lambda: pytest.fail("a first load reads its delivery once")
    wh = Warehouse(spark, feeds, TableStore(spark, store))
    wh.follow_delivery()
    for batch in (1, 2):
        wh._stage(batch)
    assert {b: wh.store.noted("source", b) for b in (1, 2, 3)} == expected | {3: None}
    changed = Altered(spark, small, "corrected", cash_transactions=lambda rows: rows.filter("batchid <> 2 or cdc_dsn % 2 = 0"))
    later = Warehouse(spark, changed, TableStore(spark, store))
    later.follow_delivery()
    assert [later.store.noted("source", b) for b in (1, 2)] == [expected[1], None]


def test_a_corrected_batch_replaces_itself_and_later_ones(spark, small, tmp_path):
    def corrected(rows):
        return rows.filter("batchid <> 2 or cdc_dsn % 2 = 0")

    store = str(tmp_path / "followed")
    Warehouse(spark, Altered(spark, small), TableStore(spark, store)).build()
    followed = Warehouse(spark, Altered(spark, small, "corrected", cash_transactions=corrected), TableStore(spark, store))
    runs = []
    historical, changes = followed._stage, followed.store.withdraw
    followed._stage = lambda batch: (runs.append(batch), historical(batch))
    followed.store.withdraw = lambda batch: (runs.append(f"withdrawn {batch}"), changes(batch))
    followed.build()
    assert runs == ["withdrawn 2", 2, 3]
    fresh = Warehouse(spark, Altered(spark, small, cash_transactions=corrected), TableStore(spark, str(tmp_path / "fresh")))
    assert prints(followed) == prints(fresh.build())


def test_a_fourth_batch_is_added_without_loading_the_others_again(spark, small, tmp_path):
    def again(rows):
        return rows.unionByName(rows.filter("batchid = 3").withColumn("batchid", F.lit(4).cast(rows.schema["batchid"].dataType)))

    def dated(rows):
        more = rows.filter("dataset = 'Batch' and batchid = 3").withColumns(
            {"batchid": F.lit(4).cast(rows.schema["batchid"].dataType), "date": F.lit(dt.date(2019, 7, 5))})
        return rows.unionByName(more)

    store = str(tmp_path / "wh")
    before = Warehouse(spark, Altered(spark, small), TableStore(spark, store)).build()
    old = {p for _, p in before.store.paths("dimcustomer")}
    wh = Warehouse(spark, Altered(spark, small, "later", cash_transactions=again, customer_cdc=again, control_totals=dated),
                   TableStore(spark, store)).build()
    assert old < {p for _, p in wh.store.paths("dimcustomer")} and wh.store.step_done("validation", 4)
    new = wh.read("dimcustomer").filter("batchid = 4")
    ids = Feeds(spark, small).batch("customer_cdc", 3).filter("cdc_flag in ('I', 'U')").select("c_id").distinct()
    assert new.count() == ids.count() > 0
    assert {r.effectivedate for r in new.collect()} == {dt.date(2019, 7, 5)}
    cash = wh.read("factcashbalances")
    last = cash.filter("batchid = 4").select("accountid", F.col("cash").alias("now"))
    prior = cash.filter("batchid = 3").select("accountid", F.col("cash").alias("then"))
    moved = (Feeds(spark, small).batch("cash_transactions", 3).filter("cdc_flag in ('I', 'U')").distinct()
             .groupBy(F.col("ct_ca_id").alias("accountid")).agg(F.sum("ct_amt").alias("moved")))
    rows = last.join(prior, "accountid").join(moved, "accountid").collect()
    assert rows and all(r.now == r.then + r.moved for r in rows)


def test_broken_rows_are_quarantined_and_not_loaded(spark, small, tmp_path):
    def planted(**values):
        def change(rows):
            first = rows.limit(1).withColumns({c: F.lit(v).cast(rows.schema[c].dataType) for c, v in values.items()})
            return rows.unionByName(first)
        return change

    wh = Warehouse(spark, Altered(
        spark, small, hr_employees=planted(employeeid=987654321, employeefirstname=None, employeejobcode=314),
        prospects=planted(agencyid="planted", city=None, batchid=1), trade_history=planted(th_t_id=-77, th_dts=None),
        finwire=planted(lineno=None)), TableStore(spark, str(tmp_path / "wh"))).build(1)
    found = {r.feed: r for r in wh.read("quarantine").filter("feed not in ('trades', 'customer_actions')").collect()}
    assert {f: found[f].broken for f in found} == {
        "hr_employees": ["employeefirstname"], "prospects": ["city"], "trade_history": ["th_dts"], "finwire": ["lineno"]}
    assert wh.read("dimbroker").filter("brokerid = 987654321").count() == 0
    assert wh.read("prospect").filter("agencyid = 'planted'").count() == 0
    assert wh.accepted("trade_history").filter("th_t_id = -77").count() == 0
    assert wh.accepted("finwire").filter("lineno is null").count() == 0
