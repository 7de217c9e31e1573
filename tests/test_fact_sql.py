"""Fact and dimension jobs against DuckDB formulations over the feeds and stored batch-1 dimensions."""

import duckdb
import pytest

from helpers import FEED_TABLES, assert_same_rows
from strata import queries as q
from strata.plans import dimensions, facts
from strata.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def duck(spark, sf, tmp_path_factory):
    wh = Warehouse.for_folder(spark, sf).build(1)
    out = tmp_path_factory.mktemp("dims")
    con = duckdb.connect()
    for t in ("dimaccount", "dimsecurity", "dimcustomer", "dimtrade", "dimcompany", "dimbroker"):
        wh.read(t, 1).drop("load_batch").write.parquet(str(out / t))
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{out / t}/*.parquet')")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    return con


@pytest.mark.parametrize("query,sql", [(q.fact_cash_balances, facts.CASH_BALANCES_SQL),
                                       (q.fact_watches, facts.WATCHES_SQL),
                                       (q.dim_trade, facts.TRADES_SQL),
                                       (q.dim_security, dimensions.SECURITY_VERSIONS_SQL),
                                       (q.dim_account, dimensions.ACCOUNT_VERSIONS_SQL)],
                         ids=["cash", "watches", "trades", "securities", "accounts"])
def test_fact_matches_sql(spark, sf, duck, query, sql):
    assert_same_rows(query(spark, sf), [tuple(r) for r in duck.execute(sql).fetchall()])
