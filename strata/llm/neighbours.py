"""Nearest neighbours by cross-polytope hashing with exact reranking.

Pseudo-random rotations (sign flips and fast Hadamard transforms) turn each
unit vector, and the signed axis nearest to it is its bucket.  A query probes
the buckets of its nearest axes in several tables, and all vectors found there
are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import stored

TABLES = 8
#: Recall that probing aims at, measured on a sample of so many queries.
RECALL, SAMPLE = 0.96, 200
#: Most vectors of either side that one task compares at once.
TILE = 20_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """The orthonormal Walsh-Hadamard transform of each row (of a power-of-two length)."""
    count, size = x.shape
    half = 1
    while half < size:
        pairs = x.reshape(count, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, size)
        half *= 2
    return x / np.sqrt(size)


class CrossPolytope:
    """Hashes vectors, of lengths up to ``longest``, to signed axes after pseudo-random rotations.

    Vectors of unequal lengths get one more coordinate that fills them up to
    the longest, so that nearness on the sphere is the inner product.
    """

    def __init__(self, dims: int, longest: float, unequal: bool, tables: int = TABLES, seed: int = 7):
        self.longest, self.unequal = longest, unequal
        self.size = 1 << (dims + unequal - 1).bit_length()
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, self.size))

    def _placed(self, x: np.ndarray, query: bool) -> np.ndarray:
        placed = np.zeros((len(x), self.size))
        placed[:, :x.shape[1]] = x / (np.linalg.norm(x, axis=1, keepdims=True) if query else self.longest)
        if self.unequal and not query:
            placed[:, x.shape[1]] = np.sqrt(np.maximum(0, 1 - (placed ** 2).sum(axis=1)))
        return placed

    def _axes(self, x: np.ndarray, query: bool) -> Iterator[np.ndarray]:
        placed = self._placed(x, query)
        for signs in self.signs:
            turned = placed
            for flip in signs:
                turned = hadamard(turned * flip)
            yield np.hstack([turned, -turned])

    def buckets(self, x: np.ndarray) -> np.ndarray:
        """The nearest signed axis of each vector in each table."""
        return np.column_stack([near.argmax(axis=1) for near in self._axes(x, False)])

    def probes(self, x: np.ndarray) -> np.ndarray:
        """For each query and table, all signed axes from the nearest on."""
        return np.stack([np.argsort(-near, axis=1, kind="stable") for near in self._axes(x, True)], axis=1)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda v: v != 0)


def _matrix(column) -> np.ndarray:
    return np.array(column.tolist(), np.float64)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows, summed in one fixed order so that a pair always gets the same value."""
    return (a * b).sum(axis=1)


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of each query, ties to the smaller id."""
    if queries.empty or rows.empty:
        return pd.DataFrame({"query": np.empty(0, np.int64), "id": np.empty(0, np.int64), "score": np.empty(0)})
    left, right = _matrix(queries["vector"]), _matrix(rows["vector"])
    ids, found = rows["id"].to_numpy(), []
    for at in range(0, len(left), 500):
        scores = left[at:at + 500] @ right.T
        if scores.shape[1] > 2 * k:
            # Keep ties with the k-th score, give or take rounding, for the exact comparison below.
            least = np.partition(scores, -k, axis=1)[:, -k, None] - 1e-9 * (1 + np.abs(scores).max())
            which, row = np.nonzero(scores >= least)
        else:
            which, row = (i.ravel() for i in np.indices(scores.shape))
        exact = _products(left[at + which], right[row])
        order = np.lexsort([ids[row], -exact, which])
        which, row, exact = which[order], row[order], exact[order]
        first = np.searchsorted(which, which)
        keep = np.arange(len(which)) - first < k
        found.append(pd.DataFrame({"query": queries["id"].to_numpy()[at + which[keep]], "id": ids[row[keep]],
                                   "score": exact[keep]}))
    return pd.concat(found)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= k).drop("n")


def compare_all(queries: pd.DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest rows of a bounded block of queries, by comparing all rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _nearest(queries, batch, k)
    return _best(rows.select("id", "vector").mapInPandas(run, "query long, id long, score double"), k)


def _probe_count(hashing: CrossPolytope, queries: DataFrame, rows: DataFrame, k: int) -> int:
    """How many axes to probe per table so that a sample of queries shows the wanted recall.

    Three standard deviations are left for chance, so a small sample must find all its neighbours.
    """
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "vector").toPandas()
    if sample.empty:
        return 1
    true = compare_all(sample, rows, k).join(rows, "id").select("query", "vector").toPandas()
    ranks = np.argsort(hashing.probes(_matrix(sample["vector"])), axis=2)
    place = true["query"].map({q: i for i, q in enumerate(sample["id"])}).to_numpy()
    buckets = hashing.buckets(_matrix(true["vector"]))
    needed = np.sort(ranks[place[:, None], np.arange(buckets.shape[1]), buckets].min(axis=1))
    missed = (1 - RECALL) * len(needed)
    return int(needed[-1 - max(int(missed - 3 * np.sqrt(missed)), 0)]) + 1


def _tiles(rows: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split crowded buckets into tiles of a bounded size; each side is copied to the other's parts."""
    def parts(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("table", "bucket").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias(name))

    # One line per table and axis.
    sizes = stored(parts(rows, "row_parts").join(parts(queries, "query_parts"), ["table", "bucket"]), "bucket-parts")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        joined = side.join(F.broadcast(sizes), ["table", "bucket"])
        return (joined.withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))))

    return dealt(rows, "row_parts", "query_parts"), dealt(queries, "query_parts", "row_parts")


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of each query row by inner product, the row itself left out.

    Returns ``query_id``, ``rank`` (from 1), the found row's id and ``score``.
    Equal scores go to the smaller id.  Rows without an id, and vectors that
    are null, all zero, of another length than most, or hold a null or
    non-finite value take no part.  Repeated ids count once per distinct
    vector.  An empty table has no neighbours.

    Equal vectors are indexed once, with their ``k + 1`` smallest ids; no other
    id of theirs can be among the ``k`` nearest.  The index covers every row.
    Queries that found fewer than ``k`` rows are compared with all rows.
    """
    data = vectors.select(F.col(f"`{key}`").cast("long").alias("own"), F.col(f"`{vector}`").alias("vector"),
                          is_query.alias("asks")).filter(F.col("own").isNotNull() & _usable(F.col("vector")))
    dims = data.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = dims["dims"] if dims else 1
    data = data.filter(F.size("vector") == dims)
    first = Window.partitionBy("vector").orderBy("own")
    distinct = stored(
        data.select("own", "vector").withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k + 1)
        .groupBy("vector").agg(F.array_sort(F.array_distinct(F.collect_list("own"))).alias("ids"))
        .select(F.xxhash64("vector").alias("hash"), F.col("ids")[0].alias("id"), "ids", "vector",
                F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v)).alias("norm")), "vectors")
    return _search(distinct, data, dims, k).select(
        "query_id", "rank", F.col("found.id").alias(key), F.col("found.score").alias("score"))


def _search(distinct: DataFrame, data: DataFrame, dims: int, k: int) -> DataFrame:
    spread = distinct.agg(F.count(F.lit(1)).alias("count"), F.min("norm").alias("low"), F.max("norm").alias("high")).first()
    high = spread["high"] or 1.0
    hashing = CrossPolytope(dims, high, high - (spread["low"] or 1.0) > 1e-3 * high)
    asked = stored(data.filter("asks").select(F.col("own").alias("query_id"), "vector")
                   .join(distinct.select("id", "vector"), "vector").select("query_id", "id").distinct(), "asked")
    queries = stored(distinct.join(asked.select("id").distinct(), "id", "left_semi").select("id", "vector"), "queries")
    probes = _probe_count(hashing, queries, distinct.select("id", "vector"), k + 1)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(buckets=list(hashing.buckets(_matrix(batch["vector"])).astype(np.int32)))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = hashing.probes(_matrix(batch["vector"]))[:, :, :probes].astype(np.int32)
            yield batch.assign(buckets=[list(tables) for tables in near])

    kind = dict(distinct.dtypes)["vector"]
    rows = (distinct.select("id", "vector").mapInPandas(index, f"id long, vector {kind}, buckets array<int>")
            .select("id", "vector", F.posexplode("buckets").alias("table", "bucket")))
    wanted = (queries.mapInPandas(probe, f"id long, vector {kind}, buckets array<array<int>>")
              .select("id", "vector", F.posexplode("buckets").alias("table", "near"))
              .select("id", "vector", "table", F.explode("near").alias("bucket")))
    rows, wanted = _tiles(stored(rows, "index"), stored(wanted, "probes"))
    tile = ["table", "bucket", "row_parts", "query_parts"]
    found = wanted.groupBy(*tile).cogroup(rows.groupBy(*tile)).applyInPandas(
        lambda q, r: _nearest(q, r, k + 1), "query long, id long, score double")
    best = stored(_best(found.groupBy("query", "id").agg(F.max("score").alias("score")), k + 1), "nearest")

    enough = best.groupBy("query").count().filter(F.col("count") >= min(k + 1, spread["count"]))
    short = stored(queries.join(enough, F.col("id") == F.col("query"), "left_anti"), "short-queries")
    blocks = -(-short.count() // TILE)
    if blocks:
        best = best.join(short.select(F.col("id").alias("query")), "query", "left_anti")
        for block in range(blocks):
            some = short.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
            best = best.unionByName(compare_all(some, distinct, k + 1))
        best = stored(best, "nearest")

    listed = best.join(distinct.select("id", "ids"), "id").select("query", "score", F.explode("ids").alias("id"))
    lists = stored(_best(listed, k + 1).groupBy("query").agg(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("order"), "id", "score"))).alias("near")), "neighbour-lists")
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("query_id")), 1, k)
    return (asked.join(lists, F.col("id") == F.col("query"))
            .select("query_id", F.posexplode(others).alias("place", "found"))
            .withColumn("rank", F.col("place") + 1))
