"""Temperature mixing: weights, repetition limit, entropy target, budgets and odd rows."""

import math
from collections import Counter, defaultdict

import pytest

from strata.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, epoch string, turn int"


def make(spark, sizes, words=3):
    rows, n = [], 0
    for source, count in sizes.items():
        for _ in range(count):
            rows.append((n, " ".join(["w"] * words), source, "clash", 0))
            n += 1
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_repetition_limit_is_met_and_every_row_is_used(spark):
    sizes = {"big": 2000, "mid": 500, "small": 100, None: 40}
    got = mix_sources(make(spark, sizes), max_repeats=2.0).collect()
    uses = Counter(r["row"]["doc_id"] for r in got)
    assert len(uses) == sum(sizes.values()) and max(uses.values()) <= 2
    per = Counter(r["source"] for r in got)
    # Repetition goes with (size ratio) ** (1 - exponent): the largest source comes once, the smallest twice.
    for source, count in sizes.items():
        want = 2 ** (math.log(2000 / count) / math.log(2000 / 40))
        assert abs(per[source] / count - want) <= 0.05 + 1 / count, source
    weights = {r["source"]: r["weight"] for r in got}
    assert sum(weights.values()) == pytest.approx(1)


def test_partial_epochs_take_whole_blocks_first(spark):
    got = mix_sources(make(spark, {"a": 3000, "b": 1000}), max_repeats=1.5).collect()
    last = [r for r in got if r["source"] == "b" and r["epoch"] == 1]
    assert abs(len(last) - 500) <= 5
    cut = max(r["turn"] for r in last)
    first = [r for r in got if r["source"] == "b" and r["epoch"] == 0]
    assert len(first) == 1000 and len({r["turn"] for r in last}) < len({r["turn"] for r in first})
    assert cut < max(r["turn"] for r in first)


def test_entropy_target(spark):
    sizes = {"a": 800, "b": 100, "c": 100}
    got = mix_sources(make(spark, sizes), entropy=1.0).collect()
    weights = {r["source"]: r["weight"] for r in got}
    assert -sum(w * math.log(w) for w in weights.values()) == pytest.approx(1.0, abs=1e-3)


def test_budget_is_spent(spark):
    got = mix_sources(make(spark, {"a": 3000, "b": 1000}), max_repeats=1.0, budget=6000).collect()
    assert abs(3 * len(got) - 6000) <= 12


def test_odd_rows(spark):
    rows = [(None, None, None, None, None), (1, "", "a", None, None), (2, "x " * 50_000, "a", None, None),
            (3, "y", "b", None, None), (3, "y", "b", None, None)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA), max_repeats=3.0).collect()
    uses = defaultdict(int)
    for r in got:
        assert set(r["row"].asDict()) == {"doc_id", "text", "source", "epoch", "turn"}
        uses[r["row"]["doc_id"]] += 1
    assert set(uses) == {None, 1, 2, 3} and uses[3] >= 2
    assert mix_sources(spark.createDataFrame([], SCHEMA), max_repeats=3.0).count() == 0
