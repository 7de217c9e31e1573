"""Change batches give the same rows as recomputing over all batches together."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import assert_same_rows
from strata import queries as q
from strata.plans import audit, facts
from strata.plans.warehouse import Warehouse
from strata.sources.store import TableStore


def _flagged(df):
    return df.filter((F.col("batchid") == 1) | F.col("cdc_flag").isin("I", "U"))


def test_market_history_batches_equal_full_recompute(spark, sf):
    wh = Warehouse.for_folder(spark, sf).build(3)
    bars = facts.distinct_bars(_flagged(wh.feeds.table("daily_market")))
    full = facts.fact_market_history(bars, wh.read("dimsecurity"), wh.read("dimcompany"), wh.eps(3))
    expected = full.filter(F.col("batchid") >= 2).select(*facts.MARKET_COLUMNS).collect()
    assert_same_rows(q.update_market_history(spark, sf), [tuple(r) for r in expected])


def test_watches_batches_equal_full_recompute(spark, sf):
    wh = Warehouse.for_folder(spark, sf).build(3)
    events = (_flagged(wh.feeds.table("watch_history")).filter(F.col("w_action").isNotNull())
              .select("w_c_id", "w_s_symb", "w_dts", "w_action", "batchid").distinct())
    full = facts.fact_watches(facts.watch_intervals(events), wh.read("dimcustomer"), wh.read("dimsecurity"))
    expected = full.select(*facts.WATCH_COLUMNS).collect()
    assert_same_rows(q.update_watches(spark, sf), [tuple(r) for r in expected])


def test_rerun_changes_nothing(spark, sf):
    rows = q.rerun_batch_idempotent(spark, sf).collect()
    assert rows and all(r.same for r in rows)


def test_scd_checks_fail_on_planted_defects(spark, tmp_path):
    d = dt.date
    end = d(9999, 12, 31)
    store = TableStore(spark, str(tmp_path / "wh"))
    schema = "nk long, sk long, effectivedate date, enddate date, iscurrent boolean, batchid int"
    clean = [(1, 1, d(2020, 1, 1), end, True, 1)]
    # Key 1 has a gap, key 2 an overlap, key 3 two open versions, key 4 an empty version, key 5 a wrong flag.
    planted = [
        (1, 1, d(2020, 1, 1), d(2020, 2, 1), False, 1), (1, 2, d(2020, 3, 1), end, True, 1),
        (2, 3, d(2020, 1, 1), d(2020, 3, 1), False, 1), (2, 4, d(2020, 2, 1), end, True, 1),
        (3, 5, d(2020, 1, 1), end, True, 1), (3, 6, d(2020, 2, 1), end, True, 1),
        (4, 7, d(2020, 1, 1), d(2020, 1, 1), False, 1), (4, 8, d(2020, 1, 1), end, True, 1),
        (5, 9, d(2020, 1, 1), end, False, 1),
    ]
    names = {"dimcompany": ("companyid", "sk_companyid"), "dimcustomer": ("customerid", "sk_customerid"),
             "dimaccount": ("accountid", "sk_accountid"), "dimsecurity": ("symbol", "sk_securityid")}
    for table, (nk, sk) in names.items():
        rows = planted if table == "dimcustomer" else clean
        df = spark.createDataFrame(rows, schema).withColumnsRenamed({"nk": nk, "sk": sk})
        store.write(df, table, 1)
    wh = Warehouse(spark, None, store)
    got = {(r.check, r.table_name): r.violations for r in audit.scd_dimensions(wh).collect()}
    assert all(v == 0 for (c, t), v in got.items() if t != "dimcustomer")
    cust = {c: v for (c, t), v in got.items() if t == "dimcustomer"}
    assert cust["chain"] >= 1 and cust["overlap"] >= 1 and cust["open"] == 1
    assert cust["consolidated"] == 1 and cust["current"] == 1


def test_restart_after_stop_equals_uninterrupted_build(spark, sf, tmp_path):
    import pytest
    from strata.plans.warehouse import StepStop
    from strata.sources.feeds import Feeds
    whole = Warehouse(spark, Feeds(spark, sf), TableStore(spark, str(tmp_path / "whole"))).build(3)
    root = str(tmp_path / "stopped")
    first = Warehouse(spark, Feeds(spark, sf), TableStore(spark, root)).stop_after("dimtrade", 3)
    with pytest.raises(StepStop):
        first.build(3)
    resumed = Warehouse(spark, Feeds(spark, sf), TableStore(spark, root)).build(3)
    a = {r.table_name: (r.rows, r.fingerprint) for r in whole.fingerprints().collect()}
    b = {r.table_name: (r.rows, r.fingerprint) for r in resumed.fingerprints().collect()}
    assert a == b


def test_growth_by_batch_adds_up(spark, sf):
    from strata.plans.audit import growth_by_batch
    wh = Warehouse.for_folder(spark, sf).build(3)
    rows = growth_by_batch(wh).collect()
    by = {(r.table_name, r.load_batch): r for r in rows}
    assert all(r.rows_written == r.rows_new + r.rows_replacing for r in rows)
    assert all(r.rows_replacing == 0 for r in rows if r.load_batch == 1)
    for table in ("dimcustomer", "dimtrade", "prospect", "factmarkethistory"):
        latest = wh.read(table).count()
        assert latest == sum(r.rows_new for (t, _), r in by.items() if t == table)


def test_trade_values_follow_the_latest_accepted_row(spark, sf):
    from strata.functions import cleanse
    wh = Warehouse.for_folder(spark, sf).build(3)
    rows = wh.accepted("trades", 1).unionByName(wh.accepted("trades", 2)).unionByName(wh.accepted("trades", 3))
    last = (rows.groupBy("t_id").agg(F.max_by(F.struct("t_st_id", "t_tt_id", "t_qty", "t_trade_price", "t_comm"),
                                              F.struct("batchid", F.coalesce("cdc_dsn", F.lit(-1)))).alias("s"))
            .select(F.col("t_id").alias("tradeid"),
                    cleanse.decode(F.col("s.t_st_id"), cleanse.TRADE_STATUS_NAMES).alias("status"),
                    cleanse.decode(F.col("s.t_tt_id"), cleanse.TRADE_TYPE_NAMES).alias("type"),
                    F.col("s.t_qty").alias("quantity"), F.col("s.t_trade_price").alias("tradeprice"),
                    F.col("s.t_comm").alias("commission")))
    got = q.update_trades(spark, sf).select("tradeid", "status", "type", "quantity", "tradeprice", "commission")
    assert got.count() > 0
    assert got.exceptAll(last.join(got.select("tradeid"), "tradeid", "left_semi")).count() == 0
