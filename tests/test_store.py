"""The table store's merged bases: same rows as before, and never out of date."""

import pytest

from strata.sources.store import MERGED, TableStore


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.createDataFrame([(k, "first") for k in range(10)], "k int, v string"), "t", 1)
    store.write(spark.createDataFrame([(1, "second"), (20, "second"), (21, "second")], "k int, v string"), "t", 2)
    return store


def rows(store, as_of=None):
    return {r["k"]: (r["v"], r["load_batch"]) for r in store.read_latest("t", ["k"], as_of).collect()}


def test_a_merged_base_reads_like_the_batches_it_replaces(spark, store):
    before = rows(store)
    assert before[0] == ("first", 1) and before[1] == before[20] == ("second", 2) and len(before) == 12
    assert store.merge_base("t", ["k"], 2)
    assert rows(store) == before
    assert rows(store, as_of=1) == {k: ("first", 1) for k in range(10)}
    plan = store.read_latest("t", ["k"])._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Window" not in plan

    store.write(spark.createDataFrame([(20, "third")], "k int, v string"), "t", 3)
    assert rows(store) == before | {20: ("third", 3)}
    assert rows(TableStore(spark, store.root)) == before | {20: ("third", 3)}


def test_few_changes_leave_the_base_as_it_is(store):
    assert not store.merge_base("t", ["k"], 2, share=0.5)
    assert store.paths("t" + MERGED) == []


def test_loading_a_batch_again_drops_the_base_that_held_it(spark, store):
    store.merge_base("t", ["k"], 2)
    store.write(spark.createDataFrame([(1, "again")], "k int, v string"), "t", 2)
    expected = {k: ("first", 1) for k in range(10)} | {1: ("again", 2)}
    assert rows(store) == expected
    assert rows(TableStore(spark, store.root)) == expected
    store.merge_base("t", ["k"], 2, share=0)
    store.withdraw(2)
    assert rows(store) == {k: ("first", 1) for k in range(10)}
