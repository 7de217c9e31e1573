"""Rendezvous sharding: balance, growth, slots and odd rows."""

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from strata.llm.sharding import rendezvous_shard, shard_manifest, with_shards

SCHEMA = "doc_id long, text string, shard string, part int"


def test_growth_moves_rows_only_into_the_new_shard(spark):
    rows = spark.range(20000).select(
        rendezvous_shard("id", [1.0] * 8).alias("a"), rendezvous_shard("id", [1.0] * 9).alias("b")).collect()
    assert all(r.a == r.b or r.b == 8 for r in rows)
    moved = sum(r.a != r.b for r in rows)
    assert abs(moved / 20000 - 1 / 9) < 0.02


def test_shares_follow_the_weights(spark):
    got = Counter(r.s for r in spark.range(20000).select(rendezvous_shard("id", [1.0, 2.0, 1.0]).alias("s")).collect())
    assert abs(got[1] / 20000 - 0.5) < 0.02 and abs(got[0] / 20000 - 0.25) < 0.02


def test_manifest_of_odd_rows(spark):
    texts = [None, "", "é" * 3, "same", "same", "x" * 100_000]
    rows = [(i % 40 if i else None, texts[i % 6], "clash", 1) for i in range(300)]
    got = shard_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), [1.0] * 4).collect()
    assert len(got) == 300
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (k, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t, _, _ in rows)
    slots, homes = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        homes[r.doc_id].add((r.shard, r.grown_shard))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_empty_table_and_clashing_name(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert shard_manifest(empty, [1.0] * 4).count() == 0
    one = with_shards(spark.createDataFrame([(1, "a", "old", 2)], SCHEMA), "doc_id", [1.0])
    assert one.columns == ["doc_id", "text", "shard", "part"] and one.select(F.max("shard")).first()[0] == 0
