"""Property checks: results do not depend on layout, and fast paths equal simple ones."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import bag
from strata.operators.keys import assign_surrogate_keys
from strata.operators.measures import rolling_extremes, rolling_extremes_frame

BASE = dt.date(2018, 1, 1)

bars_strategy = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 1200), st.integers(1, 20), st.integers(1, 20)),
    min_size=1, max_size=120, unique_by=lambda t: (t[0], t[1]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=bars_strategy, days=st.sampled_from([364, 30, 7]))
def test_block_extremes_equal_frame_extremes(spark, rows, days):
    data = [(s, BASE + dt.timedelta(days=d), Decimal(h), Decimal(lo)) for s, d, h, lo in rows]
    df = spark.createDataFrame(data, "s string, d date, h decimal(8,2), l decimal(8,2)")
    cols = ["s", "d", "high52", "high52_date", "low52", "low52_date"]
    fast = rolling_extremes(df, ["s"], "d", "h", "l", days).select(*cols)
    slow = rolling_extremes_frame(df, ["s"], "d", "h", "l", days).select(*cols)
    assert bag(fast.collect()) == bag(slow.collect())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(1, 300), parts=st.integers(1, 12), start=st.integers(0, 1000))
def test_surrogate_keys_independent_of_partitioning(spark, n, parts, start):
    df = spark.range(n).select((F.col("id") * 7 % (n + 3)).alias("k"), F.col("id").alias("v")).repartition(parts)
    keyed = assign_surrogate_keys(df, ["k", "v"], "sk", start=start, partitions=parts)
    got = [r.sk for r in keyed.orderBy("k", "v").collect()]
    assert got == list(range(start + 1, start + n + 1))


events_strategy = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 2000), st.sampled_from(["ACTV", "CNCL", None]),
              st.one_of(st.none(), st.sampled_from(["x", "y", "z"]))),
    min_size=1, max_size=80, unique_by=lambda t: (t[0], t[1]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events_strategy)
def test_bucketed_fill_and_pairing_equal_simple(spark, rows):
    from strata.operators.measures import pair_events
    from strata.operators.versions import fill_forward
    base = dt.datetime(2015, 1, 1)
    data = [(k, base + dt.timedelta(days=d), a, v) for k, d, a, v in rows]
    df = spark.createDataFrame(data, "k long, t timestamp_ntz, a string, v string")
    year = F.year("t")
    simple = fill_forward(df, ["k"], ["t"], ["v", "a"])
    split = fill_forward(df, ["k"], ["t"], ["v", "a"], bucket=year)
    assert bag(split.select("k", "t", "v", "a").collect()) == bag(simple.select("k", "t", "v", "a").collect())
    ev = df.filter(F.col("a").isNotNull())
    p1 = pair_events(ev, ["k"], "t", "a").select("k", "placed", "removed")
    p2 = pair_events(ev, ["k"], "t", "a", bucket=year).select("k", "placed", "removed")
    assert bag(p2.collect()) == bag(p1.collect())


def test_warehouse_does_not_depend_on_partitioning(spark, data_root, tmp_path):
    from strata.plans.warehouse import Warehouse
    from strata.sources.feeds import Feeds
    from strata.sources.store import TableStore
    folder = str(data_root / "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    prints = []
    try:
        for n in (3, 11):
            spark.conf.set("spark.sql.shuffle.partitions", str(n))
            wh = Warehouse(spark, Feeds(spark, folder), TableStore(spark, str(tmp_path / f"p{n}"))).build(3)
            prints.append({r.table_name: (r.rows, r.fingerprint) for r in wh.fingerprints().collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert prints[0] == prints[1]
