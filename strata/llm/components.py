"""Connected components of a large graph by alternating large and small stars.

Each round points every node's larger neighbours at the smallest node it
knows, then does the same for its smaller neighbours.  Stars flatten in a
number of rounds that grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored


def _star(links: DataFrame, step: str) -> DataFrame:
    """Per node ``a``: its smallest neighbour or itself, joined back to its links."""
    # Stored, so that the join gets both sides by plain shuffles and a node with very many links can be split.
    least = stored(links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low")), f"{step}-least")
    return links.join(least, "a")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link to a smaller component node.

    ``links`` has two integer columns ``a`` and ``b``, in either direction.
    The component is its smallest node; that node itself has no row.
    """
    links = stored(links.filter(F.col("a") != F.col("b"))
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stored(_star(both, "large").filter(F.col("b") > F.col("a"))
                       .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "large-star")
        starred = _star(large, "small")
        links = stored(starred.select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(starred.select("a", F.col("low").alias("b")))
                       .filter(F.col("a") != F.col("b")).distinct(), "small-star")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
