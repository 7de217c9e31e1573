"""Temperature mixing of sources, realised as budgeted block permutations.

A source with token share ``p`` gets the weight ``p ** exponent``, normalised.
An exponent below 1 lifts small sources.  The exponent is found by bisection,
so that either no source is repeated more often than allowed or the weights
reach a wanted entropy.  Each source then runs through whole permutations of
its blocks, and through the first blocks of one more until its token budget is
spent.  Only native expressions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import key_text, stored, whole_rows

BLOCKS = 1024
PIECES = 32
PASSES = 4


def word_count(text: str | Column) -> Column:
    """Words of a text, at least 1, so that a row without words keeps a place."""
    column = F.col(text) if isinstance(text, str) else text
    return F.greatest(F.coalesce(F.regexp_count(column, F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("bigint")


def _profile(totals: DataFrame, exponents: list[float], budget: float | None) -> dict[float, tuple[float, float]]:
    """For each exponent: the entropy of the weights and the highest repetition of a source."""
    rows = (totals.select("share", F.explode(F.array(*map(F.lit, exponents))).alias("exponent"))
            .withColumn("weight", F.pow("share", "exponent"))
            .groupBy("exponent").agg(
                F.sum("weight").alias("total"),
                F.sum(F.col("weight") * F.log("weight")).alias("log_total"),
                F.min(F.col("weight") / F.col("share")).alias("least"),
                F.max(F.col("weight") / F.col("share")).alias("most")).collect())
    found = {}
    for r in rows:
        size = budget if budget is not None else r["total"] / r["least"]
        found[r["exponent"]] = (math.log(r["total"]) - r["log_total"] / r["total"], size * r["most"] / r["total"])
    return found


def find_exponent(totals: DataFrame, max_repeats: float | None = None, entropy: float | None = None,
                  budget: float | None = None) -> float:
    """Bisect the exponent in [0, 1] over a table of source shares.

    With ``max_repeats``: the smallest exponent at which no source is repeated
    more often.  With ``entropy`` (nats): the exponent whose weights have it.
    A target that no exponent of the range reaches gives the nearer end.  Each
    pass over the table halves the bracket five times at once.
    """
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give either max_repeats or entropy")
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        steps = [low + (high - low) * i / PIECES for i in range(PIECES + 1)]
        profile = _profile(totals, steps, budget)
        met = [a for a in steps if a in profile and (profile[a][1] <= max_repeats * (1 + 1e-9) if entropy is None
                                                     else profile[a][0] <= entropy + 1e-12)]
        if not met:
            return high
        at = steps.index(min(met))
        if at == 0:
            return low
        low, high = steps[at - 1], steps[at]
    return high


def _turn(epoch: Column, block: Column) -> Column:
    """Where a block stands in the permutation of an epoch."""
    return F.xxhash64(F.lit("turn"), epoch.cast("int"), block.cast("int"))


def mixing_plan(rows: DataFrame, max_repeats: float | None = None, entropy: float | None = None,
                budget: int | None = None) -> DataFrame:
    """One row per source: weight, repetition and where its last permutation ends.

    ``rows`` has ``source``, ``place`` (a stable hash) and ``tokens``.  Without
    a ``budget`` in tokens, the mix is as large as it must be to use every
    source at least once.
    """
    block = F.pmod("place", F.lit(BLOCKS)).cast("int")
    sums = stored(rows.groupBy("source", block.alias("block")).agg(F.sum("tokens").alias("tokens")), "mix-blocks")
    totals = sums.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    whole = totals.agg(F.sum("tokens")).first()[0]
    if not whole:
        whole = 1
    totals = stored(totals.withColumn("share", F.col("tokens") / F.lit(float(whole))), "mix-sources")
    size = None if budget is None else budget / whole
    exponent = find_exponent(totals, max_repeats, entropy, size)
    sizes = totals.agg(F.sum(F.pow("share", F.lit(exponent))).alias("total"),
                       F.min(F.pow("share", F.lit(exponent - 1.0))).alias("least")).first()
    total = sizes["total"] or 1.0
    size = (total / sizes["least"] if sizes["least"] else 1.0) if size is None else size
    repeats = F.round(F.lit(size / total) * F.pow("share", F.lit(exponent - 1.0)), 9)
    plan = totals.select(
        "source", "tokens", F.lit(exponent).alias("exponent"),
        (F.pow("share", F.lit(exponent)) / F.lit(total)).alias("weight"), repeats.alias("repeats"),
        F.floor(repeats).cast("int").alias("full"),
        ((repeats - F.floor(repeats)) * F.col("tokens")).alias("rest"))

    ordered = Window.partitionBy("source").orderBy("turn", "block")
    left = F.col("source").eqNullSafe(F.col("owner"))
    needs = plan.select(F.col("source").alias("owner"), "full", "rest")
    cuts = (sums.join(needs, left).withColumn("turn", _turn(F.col("full"), F.col("block")))
            .withColumn("until", F.sum("tokens").over(ordered))
            .filter(F.col("until") > F.col("rest"))
            .groupBy("source")
            .agg(F.min(F.struct("turn", "block", (F.col("rest") - F.col("until") + F.col("tokens")).alias("rest")))
                 .alias("cut")))
    cuts = stored(cuts.select(F.col("source").alias("owner"), "cut.*"), "mix-cuts")
    inside = Window.partitionBy("source").orderBy("place")
    last = (rows.join(cuts, left & (block == F.col("block")))
            .withColumn("until", F.sum("tokens").over(inside))
            .filter(F.col("until") <= F.col("rest"))
            .groupBy("source").agg(F.max("place").alias("last_place")))
    cuts = cuts.join(last, left, "left").select("owner", F.col("turn").alias("cut_turn"),
                                                F.col("block").alias("cut_block"), "last_place")
    return stored(plan.drop("rest").join(cuts, left, "left").drop("owner"), "mix-plan")


def mix_sources(documents: DataFrame, max_repeats: float | None = None, entropy: float | None = None,
                budget: int | None = None, key: str = "doc_id", source: str = "source", text: str = "text",
                keep: list[str] | None = None) -> DataFrame:
    """Repeat or leave out rows so that the sources meet their target weights.

    Returns the struct ``row`` (the columns ``keep``, or all) with ``source``,
    ``weight`` and ``repeats`` of the source, the ``epoch`` (from 0) and the
    ``turn`` that orders the blocks within an epoch.  Without a ``budget``,
    every row comes at least once.  Rows with a null source form a source of
    their own, a row without words counts as one token, and an empty table
    gives an empty mix.  Repeated rows share one place and are taken together.
    """
    place = F.xxhash64(F.lit("place"), key_text(F.col(f"`{key}`")))
    named = F.col(f"`{source}`")
    rows = stored(documents.select(named.cast("string").alias("source"), place.alias("place"),
                                   word_count(F.col(f"`{text}`").cast("string")).alias("tokens")), "mix-rows")
    plan = mixing_plan(rows, max_repeats, entropy, budget).withColumnRenamed("source", "owner")
    kept = documents if keep is None else documents.select(*dict.fromkeys([key, source, *keep]))
    row = whole_rows(documents) if keep is None else F.struct(*[F.col(f"`{c}`") for c in keep])
    placed = kept.select(row.alias("row"), named.cast("string").alias("source"), place.alias("place"))
    joined = placed.join(plan, F.col("source").eqNullSafe(F.col("owner")))
    block = F.pmod("place", F.lit(BLOCKS)).cast("int")
    turn = _turn(F.col("full"), block)
    extra = ((turn < F.col("cut_turn")) | ((turn == F.col("cut_turn")) & (block < F.col("cut_block")))
             | ((block == F.col("cut_block")) & (F.col("place") <= F.col("last_place"))))
    copies = F.col("full") + F.coalesce(extra, F.lit(False)).cast("int")
    return (joined.withColumn("copies", copies).filter(F.col("copies") > 0)
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
            .select("row", "source", "weight", "repeats", "epoch", _turn(F.col("epoch"), block).alias("turn")))
