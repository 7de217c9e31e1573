"""Jobs on small hand-made tables with the expected values written out."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.operators.keyed import restrict
from strata.plans import dimensions, facts, positions
from strata.plans.warehouse import latest_balances, update_cash, update_market, update_trades
from strata.sources import finwire

D, END = dt.date, dt.date(9999, 12, 31)


def at(day, hour=10):
    return dt.datetime(2019, 7, day, hour)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_restrict_by_few_and_many_keys(spark):
    table = spark.range(100)
    keys = spark.createDataFrame([(3,), (3,), (500,), (None,)], "id long")
    for limit in (0, 10):
        assert [r.id for r in restrict(table, keys, ["id"], limit=limit).collect()] == [3]
        assert restrict(table, keys, ["id"], "left_anti", limit=limit).count() == 99


TRADE = ("t_id long, t_dts timestamp_ntz, t_st_id string, t_tt_id string, t_is_cash int, t_s_symb string, t_qty int, "
         "t_bid_price decimal(8,2), t_ca_id long, t_exec_name string, t_trade_price decimal(8,2), t_chrg decimal(10,2), "
         "t_comm decimal(10,2), t_tax decimal(10,2), batchid int, cdc_flag string, cdc_dsn long")


def trade(t_id, ts, status, flag=None, dsn=None, batch=1, price=None, kind="TLB", account=7, cash=1):
    money = None if price is None else Decimal(1)
    return (t_id, ts, status, kind, cash, "S", 10, Decimal(5), account, "x", price, money, money, money, batch, flag, dsn)


def test_close_times_come_from_the_status_history(spark):
    trades = spark.createDataFrame([trade(1, at(9), "CMPT"), trade(2, at(9), "CNCL", kind="TMB"), trade(3, at(9), "PNDG")], TRADE)
    history = spark.createDataFrame([(1, at(1), "PNDG"), (1, at(2), "SBMT"), (1, at(3), "CMPT"), (2, at(4), "SBMT"),
                                     (2, at(5), "CNCL"), (3, at(6), "PNDG")], "th_t_id long, th_dts timestamp_ntz, th_st_id string")
    got = rows(facts.trade_lifecycle(trades, history), "t_id", "created", "closed", "last_status")
    assert got == [(1, at(1), at(3), "CMPT"), (2, at(4), at(5), "CNCL"), (3, at(6), None, "PNDG")]


SECURITIES = ("symbol string, sk_securityid long, sk_companyid long, dividend decimal(10,2), iscurrent boolean, "
              "effectivedate date, enddate date")
ACCOUNTS = ("accountid long, sk_accountid long, sk_customerid long, sk_brokerid long, iscurrent boolean, "
            "effectivedate date, enddate date")


def test_updates_before_the_insert_are_rejected(spark):
    stored_columns = ("tradeid long, sk_createdateid int, sk_createtimeid int, sk_closedateid int, sk_closetimeid int, "
                      "sk_securityid long, sk_companyid long, sk_accountid long, sk_customerid long, sk_brokerid long, "
                      "symbol string, accountid long")
    stored = spark.createDataFrame([(1, 20190601, 101010, None, None, 1, 1, 1, 1, 1, "S", 7)], stored_columns)
    changes = spark.createDataFrame([
        trade(1, at(1), "CMPT", "U", 5, 2, Decimal(9)),
        trade(2, at(1, 8), "CMPT", "U", 1, 2, Decimal(9)), trade(2, at(1, 9), "PNDG", "I", 2, 2), trade(2, at(1, 11), "SBMT", "U", 3, 2),
        trade(3, at(1), "SBMT", "U", 4, 2),
    ], TRADE)
    securities = spark.createDataFrame([("S", 1, 1, None, True, D(2019, 1, 1), END)], SECURITIES)
    accounts = spark.createDataFrame([(7, 1, 1, 1, True, D(2019, 1, 1), END)], ACCOUNTS)
    got, rejected = update_trades(changes, stored, securities, accounts, 2)
    assert rows(got, "tradeid", "sk_createdateid", "sk_createtimeid", "sk_closedateid", "status") == [
        (1, 20190601, 101010, 20190701, "Completed"), (2, 20190701, 90000, None, "Submitted")]
    assert rows(rejected, "t_id", "reason") == [(2, "update of unknown trade"), (3, "update of unknown trade")]


BARS = "dm_date date, dm_s_symb string, dm_close decimal(8,2), dm_high decimal(8,2), dm_low decimal(8,2), dm_vol long, batchid int"
COMPANIES = "sk_companyid long, companyid long"
EPS = "companyid long, eps_sum decimal(12,2), valid_from date, valid_to date"


def bar(day, high, low=5, batch=1, close=10):
    return (day, "S", Decimal(close), Decimal(high), Decimal(low), 1, batch)


def market_dimensions(spark, first):
    return (spark.createDataFrame([("S", 1, 1, Decimal("0.50"), True, first, END)], SECURITIES),
            spark.createDataFrame([(1, 70)], COMPANIES),
            spark.createDataFrame([(70, Decimal("4.00"), D(2019, 1, 1), D(2019, 7, 1)), (70, Decimal(0), D(2019, 7, 1), END)], EPS))


def test_market_rows_have_ratio_and_yield(spark):
    bars = spark.createDataFrame([bar(D(2019, 6, 28), 12), bar(D(2019, 7, 1), 11)], BARS)
    got = rows(facts.fact_market_history(bars, *market_dimensions(spark, D(2019, 1, 1))), "sk_dateid", "peratio", "yield",
               "fiftytwoweekhigh", "sk_fiftytwoweekhighdate")
    assert got == [(20190628, Decimal("2.50"), Decimal("5.00"), Decimal(12), 20190628),
                   (20190701, None, Decimal("5.00"), Decimal(12), 20190628)]


def test_extremes_count_bars_from_before_the_first_version(spark):
    dims = market_dimensions(spark, D(2019, 3, 1))
    old = spark.createDataFrame([bar(D(2019, 2, 1), 100), bar(D(2019, 4, 1), 20)], BARS)
    new = spark.createDataFrame([bar(D(2019, 7, 1), 25, batch=2)], BARS)
    stored = facts.fact_market_history(old, *dims)
    both = old.withColumn("load_batch", F.lit(1)).unionByName(new.withColumn("load_batch", F.lit(2)))
    got = update_market(both, 2, stored, *dims)
    whole = facts.fact_market_history(old.unionByName(new), *dims).filter("batchid = 2")
    assert rows(got, *facts.MARKET_COLUMNS) == rows(whole, *facts.MARKET_COLUMNS)
    assert rows(got, "fiftytwoweekhigh") == [(Decimal(100),)]


def test_balances_are_carried_on(spark):
    accounts = spark.createDataFrame([(7, 1, 1, 1, True, D(2019, 1, 1), END), (8, 2, 2, 1, True, D(2019, 1, 1), END)], ACCOUNTS)
    before = latest_balances(spark.createDataFrame([(7, 20190601, Decimal(5)), (7, 20190630, Decimal(9))],
                                                   "accountid long, sk_dateid int, cash decimal(15,2)"))
    cash = spark.createDataFrame([(7, Decimal(-2)), (8, Decimal(3)), (8, Decimal(1))], "ct_ca_id long, ct_amt decimal(10,2)")
    got = update_cash(cash, before, accounts, 2, D(2019, 7, 1))
    assert rows(got, "sk_accountid", "sk_dateid", "cash") == [(1, 20190701, Decimal(7)), (2, 20190701, Decimal(4))]


def test_holdings_take_values_of_their_completed_trade(spark):
    trades = spark.createDataFrame(
        [(1, "Completed", 1, 2, 3, 4, 20190701, 90000, Decimal(9)), (2, "Submitted", 1, 2, 3, 4, None, None, None)],
        "tradeid long, status string, sk_customerid long, sk_accountid long, sk_securityid long, sk_companyid long, "
        "sk_closedateid int, sk_closetimeid int, tradeprice decimal(8,2)")
    changes = spark.createDataFrame([(5, 1, 0, 10), (5, 2, 10, 3)], "hh_h_t_id long, hh_t_id long, hh_before_qty int, hh_after_qty int")
    got, rejected = facts.fact_holdings(changes, trades, 2)
    assert [tuple(r) for r in got.select(*facts.HOLDING_COLUMNS).collect()] == [(5, 1, 1, 2, 3, 4, 20190701, 90000, Decimal(9), 10, 2)]
    assert rows(rejected, "hh_t_id") == [(2,)]


def test_alerts(spark):
    customers = spark.createDataFrame([(1, 5, D(1980, 1, 1)), (2, None, D(2030, 1, 1)), (3, 1, D(1900, 1, 1)), (4, 3, None)],
                                      "customerid long, tier int, dob date")
    assert rows(dimensions.customer_alerts(customers, 1, D(2019, 6, 30)), "messagetext", "messagedata") == [
        ("DOB out of range", "C_ID = 2, C_DOB = 2030-01-01"), ("DOB out of range", "C_ID = 3, C_DOB = 1900-01-01"),
        ("Invalid customer tier", "C_ID = 1, C_TIER = 5")]
    trades = spark.createDataFrame([(1, Decimal(2), 10, Decimal(21), Decimal(20)), (2, None, 10, Decimal(5), Decimal(5))],
                                   "tradeid long, tradeprice decimal(8,2), quantity int, commission decimal(10,2), fee decimal(10,2)")
    assert rows(facts.trade_alerts(trades, 1), "messagetext", "messagedata") == [
        ("Invalid trade commission", "T_ID = 1, T_COMM = 21.00")]
    market = spark.createDataFrame([("A", None), ("B", Decimal(0)), ("C", Decimal(3))], "dm_s_symb string, peratio decimal(10,2)")
    assert rows(facts.earnings_alerts(market, 1), "messagedata") == [("DM_S_SYMB = A",), ("DM_S_SYMB = B",)]


def test_financial_records(spark):
    line = ("20190401-101112FIN" + "2019" + "1" + "20190101" + "20190401" + "1000.50".rjust(17) + "200.25".rjust(17)
            + "1.50".rjust(12) + "1.40".rjust(12) + "0.20".rjust(12) + "5.00".rjust(17) + "6.00".rjust(17) + "7.00".rjust(17)
            + "100".rjust(13) + "110".rjust(13) + "Some Company")
    got = finwire.financials(spark.createDataFrame([("F", 1, line), ("F", 2, line[:60])], "filename string, lineno int, line string"))
    assert rows(got, "pts", "year", "quarter", "revenue", "earnings", "eps", "dilutedeps", "liability", "dilutedshout", "conameorcik") == [
        (dt.datetime(2019, 4, 1, 10, 11, 12), 2019, 1, Decimal("1000.50"), Decimal("200.25"), Decimal("1.50"), Decimal("1.40"),
         Decimal("7.00"), 110, "Some Company"),
        (dt.datetime(2019, 4, 1, 10, 11, 12), 2019, 1, Decimal("1000.50"), None, None, None, None, None, None)]


def test_month_end_values(spark):
    cash = spark.createDataFrame([(7, dt.datetime(2019, 1, 5), Decimal(100)), (7, dt.datetime(2019, 1, 5), Decimal(100)),
                                  (7, dt.datetime(2019, 3, 31, 23), Decimal(-30)), (8, dt.datetime(2019, 8, 1), Decimal(1))],
                                 "ct_ca_id long, ct_dts timestamp_ntz, ct_amt decimal(10,2)")
    holdings = spark.createDataFrame([(1, 1, 10), (1, 2, 4), (1, 3, 0), (5, 5, 2), (6, 6, 1)],
                                     "hh_h_t_id long, hh_t_id long, hh_after_qty int")
    trades = spark.createDataFrame([trade(1, at(1), "CMPT"), trade(5, at(1), "CMPT", account=9)], TRADE)
    trades = trades.withColumn("t_s_symb", F.when(F.col("t_id") == 5, F.lit("unpriced")).otherwise(F.lit("S")))
    closed = spark.createDataFrame([(1, 20190110, 1), (2, 20190110, 2), (3, 20190401, 1), (5, 20190415, 1), (6, 20190101, 1)],
                                   "tradeid long, sk_closedateid int, sk_closetimeid int")
    bars = spark.createDataFrame([bar(D(2019, 1, 31), 9, close=3), bar(D(2019, 3, 5), 9, close=5)], BARS)
    got = positions.month_end_values(cash, holdings, trades, closed, bars, D(2019, 1, 1), D(2019, 4, 30))
    assert [tuple(map(str, r)) for r in got.orderBy("account_id", "month_end").collect()] == [
        ("7", "2019-01-31", "100.00", "12.00", "0", "112.00"), ("7", "2019-02-28", "100.00", "12.00", "0", "112.00"),
        ("7", "2019-03-31", "70.00", "20.00", "0", "90.00"), ("7", "2019-04-30", "70.00", "0.00", "0", "70.00"),
        ("9", "2019-04-30", "0.00", "0.00", "1", "0.00")]


def test_gains_sell_the_earliest_bought_first(spark):
    def change(holding, day, price, left, customer=1):
        return (holding, day, 1, day, customer, None if price is None else Decimal(price), left)

    holdings = spark.createDataFrame([
        change(1, 20180101, 10, 5), change(1, 20180201, 20, 10), change(1, 20190101, 30, 3),  # sells 5 at 10 and 2 at 20
        change(2, 20180101, 9, -4), change(2, 20180201, 5, 2), change(2, 20180301, 8, 0),     # 4 sold short, then 2 bought at 5
        change(3, 20180101, None, 3, 2), change(3, 20180201, 4, 0, 2)],                       # bought without a price
        "tradeid long, sk_dateid int, sk_timeid int, currenttradeid long, sk_customerid long, currentprice decimal(8,2), currentholding int")
    customers = spark.createDataFrame([(1, 70, True, "N", "L"), (2, 71, True, "N", "?")],
                                      "sk_customerid long, customerid long, iscurrent boolean, nationaltaxid string, localtaxid string")
    rates = spark.createDataFrame([("N", Decimal("0.20000")), ("L", Decimal("0.05000"))], "tx_id string, tx_rate decimal(6,5)")
    got = positions.realized_gains(holdings, customers, rates).orderBy("customerid", "year")
    assert [tuple(map(str, r)) for r in got.collect()] == [
        ("70", "2018", "2", "4", "16.00", "10.00", "6.00", "0.25000", "1.50"),
        ("70", "2019", "7", "0", "210.00", "90.00", "120.00", "0.25000", "30.00"),
        ("71", "2018", "0", "3", "0.00", "0.00", "0.00", "None", "None")]
