"""Commissions along the management tree, against walking up from every employee.  All employees are made up."""

import random

import pytest
from strata.plans.positions import holding_breaks


def answering(manager, employee):
    """Everyone that following managers from an employee leads to, the employee included."""
    found = {employee}
    while (employee := manager.get(employee)) in manager and employee not in found:
        found.add(employee)
    return found


def test_breaks_of_holdings(spark):
    trade = "t_id long, t_st_id string, t_tt_id string, t_qty int, t_ca_id long, t_s_symb string, batchid int, cdc_dsn long, t_dts int"
    trades = [(1, "CMPT", "TMB", 10, 7, "A", 1, None, 1), (2, "SBMT", "TLS", 4, 7, "A", 1, None, 1), (2, "CMPT", "TLS", 4, 7, "A", 2, 5, 1),
              (3, "CNCL", "TMS", 6, 7, "A", 1, None, 1), (4, "CMPT", "TMB", 5, 8, "B", 1, None, 1), (5, "CMPT", "?", 1, 7, "A", 1, None, 1)]
    changes = [(1, 1, 0, 10), (1, 2, 10, 6), (1, 2, 10, 6), (1, 3, 6, 0), (1, 4, 9, 14), (1, 5, 0, 0), (9, 6, 3, 3)]
    found = holding_breaks(spark.createDataFrame(changes, "hh_h_t_id long, hh_t_id long, hh_before_qty int, hh_after_qty int"),
                           spark.createDataFrame(trades, trade))
    assert {r.trade_id: r.broken for r in found.collect()} == {
        3: ["trade"], 4: ["holding", "start"], 5: ["quantity"], 6: ["trade", "start"]}
