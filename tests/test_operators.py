"""Operators and cleansing rules on small hand-built rows, including odd ones.

All rows built in these tests (names, ids, phones, prices) are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions import cleanse
from strata.operators.keys import assign_surrogate_keys
from strata.operators.measures import rolling_extremes, running_balance, trailing_period_sum
from strata.operators.temporal import alias_table, point_in_time_join, resolve_alternate_key
from strata.operators.versions import build_scd2, fill_forward, last_state_per_day
from strata.plans import facts
from strata.plans.warehouse import merge_prospects, update_trades
from strata.sources import finwire
from strata.sources.contracts import trade_rules, split

D = dt.date


def test_phone_formats(spark):
    rows = [("1", "416", "555-0100", "7"), ("1", None, "555-0100", None), ("1", "416", None, "9"),
            ("", "", "555", ""), (None, "416", "555", None)]
    df = spark.createDataFrame(rows, "c string, a string, l string, e string")
    got = [r[0] for r in df.select(cleanse.phone(*[F.col(c) for c in "cale"])).collect()]
    assert got == ["+1 (416) 555-01007", "555-0100", None, "555", "(416) 555"]


def test_nameplate_three_valued(spark):
    df = spark.createDataFrame(
        [(24, 2000000, 8, None, None, None, None), (None, None, None, None, None, None, None),
         (50, 100000, 0, 50000, 0, 700, 0)],
        "age int, networth long, numbercreditcards int, income int, numberchildren int, creditrating int, numbercars int")
    got = [r[0] for r in df.select(cleanse.marketing_nameplate()).collect()]
    assert got == ["HighValue+Expenses+Spender+Inherited", None, "Boomer"]


def test_rating_and_low_grade(spark):
    df = spark.createDataFrame([("BBB-",), ("BB+",), ("ZZ",), (None,), ("AA",)], "r string")
    got = [(r[0], r[1]) for r in df.select(cleanse.rating(F.col("r")), cleanse.low_grade(F.col("r"))).collect()]
    assert got == [("BBB-", False), ("BB+", True), (None, None), (None, True), ("AA", False)]


def test_fixed_width_short_line_and_junk(spark):
    line = "20190101-101010CMP" + "Acme".ljust(60) + "0000000042" + "ACTV" + "TX" + "AAA "
    df = spark.createDataFrame([("F", 1, line), ("F", 2, "20190101-101010XYZjunk")], "filename string, lineno int, line string")
    rows = finwire.companies(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.companyname, r.cik, r.status, r.sprating, r.foundingdate, r.ceoname) == ("Acme", 42, "ACTV", "AAA", None, None)
    assert r.pts == dt.datetime(2019, 1, 1, 10, 10, 10)


def test_surrogate_keys_match_global_numbering(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("k"), (F.col("id") % 3).alias("v"))
    keyed = assign_surrogate_keys(df, ["k", "v"], "sk", start=10, partitions=7)
    got = sorted((r.k, r.v, r.sk) for r in keyed.collect())
    assert [g[2] for g in got] == list(range(11, 511))


def test_same_day_states_and_versions(spark):
    ts = dt.datetime
    df = spark.createDataFrame([(1, ts(2020, 3, 1, 9), "A"), (1, ts(2020, 3, 1, 17), "B"), (1, ts(2020, 3, 5, 8), None)],
                               "k long, t timestamp_ntz, city string")
    filled = fill_forward(df, ["k"], ["t"], ["city"])
    v = build_scd2(last_state_per_day(filled, ["k"], "t", ["t"]), ["k"]).orderBy("effectivedate").collect()
    assert [(r.city, r.effectivedate, r.enddate, r.iscurrent) for r in v] == [
        ("B", D(2020, 3, 1), D(2020, 3, 5), False), ("B", D(2020, 3, 5), D(9999, 12, 31), True)]


def test_point_in_time_join_half_open(spark):
    facts_df = spark.createDataFrame([(1, D(2020, 3, 5)), (1, D(2020, 2, 1))], "k long, d date")
    dim = spark.createDataFrame([(1, 10, D(2020, 3, 1), D(2020, 3, 5)), (1, 11, D(2020, 3, 5), D(9999, 12, 31))],
                                "k long, sk long, effectivedate date, enddate date")
    got = point_in_time_join(facts_df, dim, "k", "k", "d", {"sk": "sk"}, how="left").orderBy("d").collect()
    assert [(r.d, r.sk) for r in got] == [(D(2020, 2, 1), None), (D(2020, 3, 5), 11)]


def test_alternate_key_resolution(spark):
    cmp = spark.createDataFrame([(42, "Acme"), (0, "Zero"), (7, "Twin"), (8, "Twin")], "cik long, name string")
    refs = spark.createDataFrame([("0000000042",), ("0000000000",), ("Acme",), ("Twin",), ("42",), ("Nope",)], "r string")
    got = {r.r: (r.companyid, r.ref_status) for r in resolve_alternate_key(refs, "r", alias_table(cmp, "cik", "name")).collect()}
    assert got == {"0000000042": (42, "resolved"), "0000000000": (0, "resolved"), "Acme": (42, "resolved"),
                   "Twin": (None, "ambiguous"), "42": (42, "resolved"), "Nope": (None, "unresolved")}


def test_rolling_extremes_ties_take_latest_day(spark):
    base = D(2020, 1, 1)
    bars = spark.createDataFrame([("S", base + dt.timedelta(days=n), Decimal(h), Decimal(1)) for n, h in
                                  [(0, "10"), (5, "10"), (368, "8"), (369, "7")]],
                                 "s string, d date, h decimal(8,2), l decimal(8,2)")
    got = rolling_extremes(bars, ["s"], "d", "h", "l").orderBy("d").collect()
    assert [(int(r.high52), (r.high52_date - base).days) for r in got] == [(10, 0), (10, 5), (10, 5), (8, 368)]


def test_trailing_eps_and_ratios(spark):
    q = spark.createDataFrame([(1, 2020, n, Decimal(n), D(2020, 1, 1) + dt.timedelta(days=91 * n)) for n in range(1, 6)],
                              "c long, y int, q int, eps decimal(10,2), s date")
    got = trailing_period_sum(q, ["c"], ["y", "q"], "eps", "s").orderBy("q").collect()
    assert [int(r.trailing_sum) for r in got] == [1, 3, 6, 10, 14]
    assert got[-1].valid_to == D(9999, 12, 31)


def test_running_balance_by_day(spark):
    tx = spark.createDataFrame([(1, D(2020, 1, 1), Decimal("100")), (1, D(2020, 1, 1), Decimal("-30")),
                                (1, D(2020, 1, 2), Decimal("5"))], "a long, d date, amt decimal(10,2)")
    got = running_balance(tx, ["a"], "d", "amt").orderBy("d").collect()
    assert [r.balance for r in got] == [Decimal("70.00"), Decimal("75.00")]


def test_watch_pairing(spark):
    ts = dt.datetime
    ev = spark.createDataFrame([(1, "S", ts(2020, 1, 1), "ACTV", 1), (1, "S", ts(2020, 1, 2), "CNCL", 1),
                                (1, "S", ts(2020, 1, 3), "ACTV", 1), (2, "S", ts(2020, 1, 1), "CNCL", 1),
                                (3, "S", ts(2020, 1, 1), None, 1)],
                               "w_c_id long, w_s_symb string, w_dts timestamp_ntz, w_action string, batchid int")
    got = sorted((r.w_c_id, r.placed.day, r.removed.day if r.removed else None)
                 for r in facts.watch_intervals(ev).collect())
    assert got == [(1, 1, 2), (1, 3, None)]


def test_trade_contract(spark):
    df = spark.createDataFrame([(1, "PNDG", Decimal("5.00"), 1), (2, "CMPT", None, 1), (3, "CMPT", Decimal("-1"), 5)],
                               "t_id long, t_st_id string, t_trade_price decimal(8,2), t_is_cash int")
    df = df.select("*", *[F.lit(None).cast(t).alias(c) for c, t in
                          [("t_qty", "int"), ("t_bid_price", "decimal(8,2)"), ("t_ca_id", "long"),
                           ("t_chrg", "decimal(10,2)"), ("t_comm", "decimal(10,2)"), ("t_tax", "decimal(10,2)")]])
    _, rejected = split(df, trade_rules())
    got = {r.t_id: list(r.broken) for r in rejected.collect()}
    assert got == {1: ["t_trade_price"], 3: ["t_is_cash", "t_trade_price"]}


def test_trade_upsert_in_sequence_order(spark):
    ts = dt.datetime
    cols = ("t_id long, t_dts timestamp_ntz, t_st_id string, t_tt_id string, t_is_cash int, t_s_symb string, "
            "t_qty int, t_bid_price decimal(8,2), t_ca_id long, t_exec_name string, t_trade_price decimal(8,2), "
            "t_chrg decimal(10,2), t_comm decimal(10,2), t_tax decimal(10,2), batchid int, cdc_flag string, cdc_dsn long")
    rows = [(9, ts(2019, 7, 1, 0, 3, 4), "CMPT", "TLB", 1, "S", 10, Decimal(1), 5, "x", Decimal(2), None, None, None, 2, "U", 3),
            (9, ts(2019, 7, 1, 9, 59, 59), "PNDG", "TLB", 1, "S", 10, Decimal(1), 5, "x", None, None, None, None, 2, "I", 1),
            (9, ts(2019, 7, 1, 10, 0, 0), "SBMT", "TLB", 1, "S", 10, Decimal(1), 5, "x", None, None, None, None, 2, "U", 2)]
    changes = spark.createDataFrame(rows, cols)
    stored = spark.createDataFrame([], "tradeid long, sk_createdateid int, sk_createtimeid int, sk_closedateid int, "
                                       "sk_closetimeid int, sk_securityid long, sk_companyid long, sk_accountid long, "
                                       "sk_customerid long, sk_brokerid long, symbol string, accountid long")
    sec = spark.createDataFrame([("S", 1, 2, True)], "symbol string, sk_securityid long, sk_companyid long, iscurrent boolean")
    acc = spark.createDataFrame([(5, 3, 4, 6, True)], "accountid long, sk_accountid long, sk_customerid long, sk_brokerid long, iscurrent boolean")
    out, rejected = update_trades(changes, stored, sec, acc, 2)
    r = out.collect()
    assert len(r) == 1 and rejected.count() == 0
    assert (r[0].status, r[0].sk_createtimeid, r[0].sk_closetimeid, r[0].tradeprice) == ("Completed", 95959, 304, Decimal("2.00"))


def test_prospect_merge_null_safe(spark):
    from strata.plans.dimensions import PROSPECT_ATTRIBUTES
    schema = ", ".join(["agencyid string", "sk_recorddateid int", "sk_updatedateid int", "batchid int"]
                       + [f"{a} string" for a in PROSPECT_ATTRIBUTES] + ["marketingnameplate string"])
    stored = spark.createDataFrame([("A", 20190630, 20190630, 1) + (None,) * 22], schema)
    snap = spark.createDataFrame([("A", 20190701, 20190701, 2) + (None,) * 22, ("B", 20190701, 20190701, 2) + (None,) * 22], schema)
    got = {r.agencyid: (r.sk_recorddateid, r.sk_updatedateid, r.batchid)
           for r in merge_prospects(stored, snap, 2, 20190701).collect()}
    assert got == {"A": (20190701, 20190630, 1), "B": (20190701, 20190701, 2)}


def test_fill_bases(spark):
    ts = dt.datetime
    df = spark.createDataFrame([(1, ts(2020, 1, 1), "A", "f"), (1, ts(2020, 2, 1), "B", None),
                                (1, ts(2020, 3, 1), None, None)], "k long, t timestamp_ntz, city string, g string")
    prev = fill_forward(df, ["k"], ["t"], ["city", "g"]).orderBy("t").collect()
    first = fill_forward(df, ["k"], ["t"], ["city", "g"], base="first").orderBy("t").collect()
    assert [(r.city, r.g) for r in prev] == [("A", "f"), ("B", "f"), ("B", "f")]
    assert [(r.city, r.g) for r in first] == [("A", "f"), ("B", "f"), ("A", "f")]


def test_store_reports_rows_written(spark, tmp_path):
    from strata.sources.store import TableStore
    store = TableStore(spark, str(tmp_path / "s"))
    assert store.write(spark.range(7), "t", 1) == 7
    assert store.rows_written("t", 1) == 7
    assert store.write(spark.range(3), "t", 2) == 3
    again = TableStore(spark, str(tmp_path / "s"))
    assert again.read("t").count() == 10 and again.rows_written("t", 1, 2) == 10
