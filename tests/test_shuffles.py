"""How often the large steps of a load shuffle their rows, which bounds what it needs at size."""

import datetime as dt

from pyspark.sql import functions as F

from strata.operators.keys import assign_surrogate_keys
from strata.operators.measures import rolling_extremes
from strata.operators.temporal import point_in_time_join
from strata.operators.versions import build_scd2
from strata.plans import dimensions as dims
from strata.plans import facts
from strata.sources.actions import FLAT_COLUMNS


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(df) -> int:
    return plan(df).count("Exchange hashpartitioning")


def actions(spark):
    kinds = {"actionts": "timestamp_ntz", "c_id": "bigint", "c_tier": "int", "c_dob": "date", "ca_id": "bigint",
             "ca_tax_st": "int", "ca_b_id": "bigint"}
    return spark.range(1).select(*[F.col("id").cast("string").try_cast(kinds.get(c, "string")).alias(c) for c in FLAT_COLUMNS])


def test_customer_versions_need_one_shuffle(spark):
    assert shuffles(build_scd2(dims.customer_states(actions(spark)), ["c_id"])) == 1


def test_rolling_extremes_join_nothing(spark):
    bars = spark.createDataFrame([("A", dt.date(2020, 1, 2), 2, 1)], "s string, d date, h int, l int")
    found = rolling_extremes(bars, ["s"], "d", "h", "l")
    assert shuffles(found) == 1 and "Join" not in plan(found)


def test_bars_stay_in_place_for_a_join_on_their_key(spark):
    bars = spark.createDataFrame([("A", dt.date(2020, 1, 2), 2, 1), ("A", dt.date(2021, 3, 1), 4, 3)], "s string, d date, h int, l int")
    names = spark.createDataFrame([("A", "Acme")], "s string, name string")
    found = rolling_extremes(bars, ["s"], "d", "h", "l").join(names.hint("merge"), "s")
    assert shuffles(found) == 2  # One for the bars and one for the names.
    assert [(r["high52"], r["low52"], r["name"]) for r in found.orderBy("d").collect()] == [(2, 1, "Acme"), (4, 3, "Acme")]


def test_surrogate_keys_are_read_back_without_a_shuffle(spark):
    keyed = assign_surrogate_keys(spark.range(20).select((F.col("id") * 7 % 20).alias("k")), ["k"], "sk", partitions=4)
    wide = keyed.filter(F.col("sk") != F.col("k") + 1)
    assert wide.isEmpty() and "Window [row_number" not in plan(keyed)


def test_facts_stay_in_place_for_a_small_dimension(spark):
    day = dt.date(2020, 1, 2)
    asked = spark.createDataFrame([("A", day)], "k string, day date")
    dim = spark.createDataFrame([("A", 1, day, dt.date(9999, 12, 31))], "k string, sk int, effectivedate date, enddate date")
    found = point_in_time_join(asked, dim, "k", "k", "day", {"sk": "sk"})
    assert shuffles(found) == 0 and found.first()["sk"] == 1


def test_daily_balances_remove_repeats_in_the_same_shuffle(spark):
    at = dt.datetime(2020, 1, 2, 9)
    cash = spark.createDataFrame([(1, at, 5, "in"), (1, at, 5, "in"), (1, at, 2, "in")],
                                 "ct_ca_id long, ct_dts timestamp_ntz, ct_amt int, ct_name string")
    account = spark.createDataFrame([(1, 7, 8, dt.date(2020, 1, 1), dt.date(9999, 12, 31))],
                                    "accountid long, sk_accountid long, sk_customerid long, effectivedate date, enddate date")
    balances = facts.fact_cash_balances(cash, account)
    assert shuffles(balances) == 2
    assert [int(r["cash"]) for r in balances.collect()] == [7]
