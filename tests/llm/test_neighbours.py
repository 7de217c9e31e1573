"""Nearest neighbours: exactness of scores, recall against brute force and odd vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import neighbours
from strata.llm.neighbours import CrossPolytope, hadamard, nearest

SCHEMA = "vec_id long, embedding array<float>, id string, score int"


def brute(vectors, query, k):
    scores = sorted(((-float((vectors[query] * v).sum()), i) for i, v in vectors.items() if i != query))
    return [i for _, i in scores[:k]]


def table(spark, vectors):
    return spark.createDataFrame([(i, [float(x) for x in v], "clash", 0) for i, v in vectors.items()], SCHEMA)


def test_rotation_keeps_products():
    x = np.random.default_rng(0).normal(size=(5, 64))
    assert np.allclose(hadamard(x) @ hadamard(x).T, x @ x.T)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hashing = CrossPolytope(64, 1.0, False)
    assert (hashing.buckets(unit) == hashing.probes(unit)[:, :, 0]).all()


@pytest.mark.parametrize("scaled", [False, True])
def test_recall_on_unclustered_vectors(spark, scaled):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(8000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x = (x * rng.uniform(0.5, 2, (8000, 1)) if scaled else x).astype(np.float32).astype(float)
    vectors = dict(enumerate(x))
    rows = nearest(table(spark, vectors), F.col("vec_id") % 100 == 0).collect()
    found = {}
    for r in rows:
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
        assert r.score == pytest.approx(float((vectors[r.query_id] * vectors[r.vec_id]).sum()), abs=1e-12)
    assert set(found) == set(range(0, 8000, 100)) and all(len(f) == 20 for f in found.values())
    assert np.mean([len(set(brute(vectors, q, 20)) & set(f)) / 20 for q, f in found.items()]) >= 0.9


def test_ties_copies_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE", 7)
    rng = np.random.default_rng(2)
    vectors = {i: rng.integers(-2, 3, 4).astype(float) + 0.5 for i in range(60)}
    vectors |= {i: np.array([1.0, 2.0, 0.5, 0.5]) for i in range(60, 130)}
    nan, inf = float("nan"), float("inf")
    odd = [(200, None, "", 0), (220, [0.0] * 4, "", 0), (240, [1.0, None, 0.0, 0.0], "", 0), (260, [nan, 1.0, 1.0, 1.0], "", 0),
           (280, [inf, 1.0, 1.0, 1.0], "", 0), (None, [1.0] * 4, "", 0), (300, [9.0], "", 0), (320, [], "", 0)]
    docs = table(spark, vectors).unionByName(spark.createDataFrame(odd, SCHEMA))
    docs = docs.unionByName(docs.filter("vec_id = 61"))
    rows = nearest(docs, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    for q in range(0, 130, 20):
        assert [r.vec_id for r in rows if r.query_id == q] == brute(vectors, q, 20)
        assert [r.rank for r in rows if r.query_id == q] == list(range(1, 21))
    assert {r.query_id for r in rows} == set(range(0, 130, 20))


def test_few_and_no_rows(spark):
    few = {0: np.array([1.0, 0.0]), 1: np.array([0.5, 0.5]), 2: np.array([-1.0, 0.0])}
    rows = nearest(table(spark, few), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in rows] == [(0, 1, 1, 0.5), (0, 2, 2, -1.0)]
    assert nearest(table(spark, few).limit(0), F.lit(True)).count() == 0
    assert nearest(table(spark, {0: few[0]}), F.lit(True)).count() == 0
