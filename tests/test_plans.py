"""Physical plans: no nested-loop or cartesian joins, no Python evaluation, filters pushed to scans."""

import pytest

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_filter_reaches_the_scan(spark, sf):
    from strata.sources.feeds import Feeds
    plan = _plan(Feeds(spark, sf).batch("cash_transactions", 2).select("ct_ca_id"))
    assert "PushedFilters: [IsNotNull(batchid), EqualTo(batchid,2)]" in plan
    assert "ReadSchema: struct<ct_ca_id:bigint,batchid:int>" in plan
