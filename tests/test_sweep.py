"""The sweep over time gives the same rows as comparing all versions, and stays cheap where there are many."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import bag
from strata.operators.temporal import intersect_versions, point_in_time_join

DAY, END = dt.date(2018, 11, 20), dt.date(9999, 12, 31)
VERSION = "k string, sk int, effectivedate date, enddate date"


def versions(rng, keys, most, gaps=True):
    """Versions of some keys, one after the other, some with gaps between them and some empty."""
    rows = []
    for key in keys:
        days = sorted(rng.sample(range(200), rng.randrange(most)))
        for i, day in enumerate(days):
            until = DAY + dt.timedelta(days[i + 1]) if i + 1 < len(days) else rng.choice([END, DAY + dt.timedelta(day + 3)])
            if gaps and rng.random() < 0.2:
                until = DAY + dt.timedelta(day + rng.randrange(2))
            rows.append((key, len(rows), DAY + dt.timedelta(day), until))
    return rows


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("seed", [1, 2])
def test_same_rows_as_the_join(spark, how, seed):
    rng = random.Random(seed)
    dim = spark.createDataFrame(versions(rng, "abcdef", 40), VERSION)
    facts = [(i, rng.choice("abcdefg"), DAY + dt.timedelta(rng.randrange(-20, 220))) for i in range(400)]
    facts += [(400, None, DAY), (401, "a", None), (402, None, None), (0, *facts[0][1:])]
    facts = spark.createDataFrame(facts, "id int, k string, day date")
    plain, swept = [point_in_time_join(facts, dim, "k", "k", "day", {"sk": "found", "enddate": "until"}, how, sweep=s)
                    for s in (False, True)]
    assert plain.columns == swept.columns
    assert bag(map(tuple, plain.collect())) == bag(map(tuple, swept.collect()))


@pytest.mark.parametrize("seed", [3, 4])
def test_same_overlaps_as_the_join(spark, seed):
    rng = random.Random(seed)
    parent = spark.createDataFrame(versions(rng, "abcd", 40), VERSION)
    child = spark.createDataFrame([(rng.choice("abcde"), i, s, e) for _, i, s, e in versions(rng, range(30), 6)],
                                  "owner string, id int, effectivedate date, enddate date")
    # An empty child version overlaps nothing.
    plain = intersect_versions(child.filter("effectivedate < enddate"), parent.filter("effectivedate < enddate"), "owner", "k",
                               {"sk": "parent"}, sweep=False)
    swept = intersect_versions(child, parent, "owner", "k", {"sk": "parent"}, sweep=True)
    assert plain.columns == swept.columns and plain.count() > 50
    assert bag(map(tuple, plain.collect())) == bag(map(tuple, swept.select(*plain.columns).collect()))


def test_a_key_with_very_many_versions_is_swept(spark):
    days = spark.range(20_000).select(F.lit("busy").alias("k"), F.col("id").cast("int").alias("sk"),
                                      F.date_add(F.lit(dt.date(1950, 1, 1)), F.col("id").cast("int")).alias("effectivedate"))
    dim = days.withColumn("enddate", F.date_add("effectivedate", 1))
    facts = spark.range(100_000).select("id", F.lit("busy").alias("k"), F.date_add(F.lit(dt.date(1950, 1, 1)), (
        F.col("id") % 20_000).cast("int")).alias("day"))
    found = point_in_time_join(facts, dim, "k", "k", "day", {"sk": "sk"})
    assert found.filter(F.col("sk") == F.col("id") % 20_000).count() == 100_000
    # No join pairs facts with versions: the only one brings in what earlier months leave open.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and "LeftOuter" in plan
