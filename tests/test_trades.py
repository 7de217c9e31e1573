"""Change rows of trades that lack a sequence number keep their values.  The trades are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from strata.plans.facts import DIM_TRADE_COLUMNS
from strata.plans.warehouse import update_trades

END = dt.date(9999, 12, 31)
ROWS = ("t_id long, t_dts timestamp_ntz, t_st_id string, t_tt_id string, t_is_cash int, t_s_symb string, t_qty int, "
        "t_bid_price decimal(8,2), t_ca_id long, t_exec_name string, t_trade_price decimal(8,2), t_chrg decimal(10,2), "
        "t_comm decimal(10,2), t_tax decimal(10,2), batchid int, cdc_flag string, cdc_dsn long")


def change(trade, minute, status, flag, number, quantity=5, price="9.50"):
    return (trade, dt.datetime(2019, 7, 1, 10, minute), status, "TLB", 1, "SYM", quantity, Decimal("9.00"), 7, "Trader",
            Decimal(price) if price else None, None, None, None, 2, flag, number)


@pytest.fixture(scope="module")
def result(spark):
    securities = spark.createDataFrame([("SYM", 3, 4, True)], "symbol string, sk_securityid long, sk_companyid long, iscurrent boolean")
    accounts = spark.createDataFrame([(7, 5, 6, 8, True)],
                                     "accountid long, sk_accountid long, sk_customerid long, sk_brokerid long, iscurrent boolean")
    rows = [change(1, 1, "SBMT", "U", None, 50),                                        # stored, one row without a number
            change(2, 1, "PNDG", "I", None), change(2, 2, "SBMT", "U", None), change(2, 3, "CMPT", "U", 12),  # new
            change(3, 9, "CMPT", "U", None), change(3, 1, "PNDG", "I", 20, 6, None),    # update before its insert
            change(4, 1, "CMPT", "U", None), change(5, 5, "CNCL", "U", None), change(5, 1, "SBMT", "I", None)]
    stored = update_trades(spark.createDataFrame([change(1, 0, "PNDG", "I", 1)], ROWS),
                           spark.createDataFrame([], spark_schema()), securities, accounts, 1)[0]
    found, rejected = update_trades(spark.createDataFrame(rows, ROWS), stored, securities, accounts, 2)
    return {r.tradeid: r for r in found.collect()}, sorted((r.t_id, r.reason) for r in rejected.collect())


def spark_schema():
    kinds = {"status": "string", "type": "string", "cashflag": "boolean", "executedby": "string", "bidprice": "decimal(8,2)",
             "tradeprice": "decimal(8,2)", "fee": "decimal(10,2)", "commission": "decimal(10,2)", "tax": "decimal(10,2)"}
    return ", ".join(f"{c} {kinds.get(c, 'long' if c.startswith('sk_') or c == 'tradeid' else 'int')}"
                     for c in DIM_TRADE_COLUMNS) + ", symbol string, accountid long"


def test_a_stored_trade_keeps_its_values(result):
    trade = result[0][1]
    assert (trade.status, trade.quantity, trade.tradeprice, trade.batchid) == ("Submitted", 50, Decimal("9.50"), 2)
    assert trade.sk_createtimeid == 100000 and trade.sk_closedateid is None


def test_new_trades_are_created_and_closed_in_order(result):
    assert (result[0][2].status, result[0][2].sk_createtimeid, result[0][2].sk_closetimeid) == ("Completed", 100100, 100300)
    assert (result[0][5].status, result[0][5].sk_createtimeid, result[0][5].sk_closetimeid) == ("Canceled", 100100, 100500)


def test_updates_before_the_insert_are_rejected(result):
    assert (result[0][3].status, result[0][3].quantity, result[0][3].sk_closedateid) == ("Pending", 6, None)
    assert set(result[0]) == {1, 2, 3, 5}
    assert result[1] == [(3, "update of unknown trade"), (4, "update of unknown trade")]
