"""SimHash fingerprints, covering masks and near-duplicate groups against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.simhash import covering_masks, fingerprint, keep_one, near_duplicates, near_links

SCHEMA = "doc_id long, text string, print string, component_id int"


def union(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_every_pair_within_the_radius_meets_under_a_mask():
    rng = random.Random(0)
    for fixed in (0, covering_masks(3)[4]):
        masks = covering_masks(3, fixed)
        free = [b for b in range(64) if not fixed >> b & 1]
        for _ in range(3000):
            flipped = sum(1 << b for b in rng.sample(free, 3))
            assert any(m & flipped == 0 for m in masks)


def test_fingerprint_uses_the_majority_of_shingle_hashes(spark):
    text = "The cat sat\ton the mat. the cat sat ON the É mat"
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)]
    hashes = [r.h % 2 ** 64 for r in spark.createDataFrame([(s,) for s in shingles], "s string")
              .select(F.xxhash64("s").alias("h")).collect()]  # the built-in hash has the same seed
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) == want
    assert fingerprint(None) == fingerprint(" \n") == 0
    assert fingerprint("One Two") == spark.range(1).select(F.xxhash64(F.lit("one two"))).first()[0] % 2 ** 64


@pytest.mark.parametrize("limit", [5, 2000])
def test_links_connect_what_all_pairs_would(spark, limit):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for center in list(prints)[:4]:
        for _ in range(60):  # chains of small changes, so that groups reach beyond the radius
            center ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 4])))
            prints.add(center)
    prints = {p - 2 ** 64 if p >> 63 else p for p in prints}
    want = union(prints, [(a, b) for a, b in combinations(prints, 2) if ((a ^ b) % 2 ** 64).bit_count() <= 3])
    rows = spark.createDataFrame([(p,) for p in prints], "print long")
    links = near_links(rows, 3, limit)
    got = {r.node: r.component for r in components(links).collect()}
    assert {p: got.get(p, p) for p in prints} == want


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 200)] + [(5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 201)}, **{1000 + i: 1000 for i in range(1, 200)}}


def test_groups_and_kept_rows(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(9, base, "x", 1), (3, base, "x", 1), (5, base.replace("w7 ", "v7 "), "x", 1), (1, "other words here", None, 1),
            (2, None, None, None), (4, "", None, None), (None, base, None, None), (3, base, "x", 1), (None, "solo row", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {(9, 3), (3, 3), (5, 3), (1, 1), (2, 2), (4, 2), (None, 3), (None, None)}
    kept = keep_one(docs)
    assert kept.schema == docs.schema
    assert Counter(r.doc_id for r in kept.collect()) == Counter({3: 1, 1: 1, 2: 1, None: 1})
    assert near_duplicates(docs.limit(0)).count() == keep_one(docs.limit(0)).count() == 0


def test_missing_and_shared_ids(spark):
    first, second, third = (" ".join(f"{c}{i}" for i in range(300)) for c in "abc")
    rows = [(1, first, "x", 1), (1, second, "x", 1), (None, first, None, 1), (None, third, "y", 1), (None, third, "z", 1),
            (1, second, "w", 1), (1, second, "w", 1)]
    kept = keep_one(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(1, first), (1, second), (None, third)])
