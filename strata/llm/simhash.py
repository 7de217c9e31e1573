"""SimHash near-duplicates with covering locality-sensitive hashing.

A text's fingerprint is the bitwise majority of the hashes of its word
shingles.  Near copies differ in few bits.  Bit masks built from a linear code
find them without missing any: each bit gets a short code vector, each mask
leaves out the bits whose vectors are orthogonal to one direction, and for any
``radius`` differing bits some direction is orthogonal to them all.  Two
fingerprints within the radius therefore agree under at least one mask.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.tables import stored, whole_rows

SEED = 42
BITS = 64
#: Buckets with more fingerprints are split by further masks.
BUCKET_LIMIT = 2000
CHUNK = 1 << 15
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of a text; 0 if it has no words.

    Words are split at white space after lower-casing A-Z.  A text of fewer
    words than a shingle has its whole sequence as the only shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths).tolist(), ends.tolist()[shingle - 1:] or [len(joined)]
    total, counts = len(ends), np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, total, CHUNK):
        spans = zip(starts[at:at + CHUNK], ends[at:at + CHUNK])
        hashes = np.array([digest(joined[s:e], SEED) for s, e in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(shingle: int):
    """A column function from text to fingerprint, as a signed long."""
    @F.arrow_udf("long")
    def column(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))
    return column


def covering_masks(radius: int, fixed: int = 0) -> list[int]:
    """Masks over the bits not in ``fixed`` (which all keep) that cover every ``radius`` of them."""
    directions = 1 << (radius + 1)
    masks = [fixed] * directions
    free = [b for b in range(BITS) if not fixed >> b & 1]
    for i, bit in enumerate(free):
        vector = i % (directions - 1) + 1
        for direction in range(1, directions):
            if (vector & direction).bit_count() % 2:
                masks[direction] |= 1 << bit
    return masks[1:]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _spanning_links(radius: int):
    """Links that connect the fingerprints of each bucket as all pairs within the radius would."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = []
            for members in batch["members"]:
                rest = np.unique(np.asarray(members, np.int64))
                waiting = []
                while rest.size:
                    if not waiting:
                        waiting, rest = [rest[0]], rest[1:]
                    node = waiting.pop()
                    near = np.bitwise_count((rest ^ node).view(np.uint64)) <= radius
                    if near.any():
                        found = rest[near]
                        pairs.append(np.column_stack([np.full(found.size, node), found]))
                        waiting.extend(found)
                        rest = rest[~near]
            both = np.concatenate(pairs) if pairs else np.empty((0, 2), np.int64)
            yield pd.DataFrame({"a": both[:, 0], "b": both[:, 1]})
    return run


def near_links(distinct: DataFrame, radius: int, limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links that connect all distinct fingerprints (column ``print``) within the radius.

    Each level buckets the fingerprints by their masked bits.  Buckets beyond
    the limit go on to the next level, where further masks over their free
    bits split them and still cover every pair.  As the free bits halve from
    level to level, the last buckets are small whatever the data.
    """
    spark = distinct.sparkSession
    level, fixed = distinct.select("print", F.lit(0).cast("long").alias("fixed")), [0]
    links = None
    while True:
        masks = [(_signed(f), _signed(m)) for f in fixed for m in covering_masks(radius, f)]
        last = all(BITS - (m % (1 << BITS)).bit_count() <= 8 for _, m in masks)
        if len(fixed) == 1:
            masked = level.withColumn("mask", F.explode(F.lit([m for _, m in masks]).cast("array<long>")))
        else:
            masked = level.join(F.broadcast(spark.createDataFrame(masks, "fixed long, mask long")), "fixed")
        keyed = masked.select("print", "mask", F.col("print").bitwiseAND(F.col("mask")).alias("key"))
        sizes = keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > 1)
        sizes = stored(sizes, "bucket-sizes")
        shared = stored(keyed.join(sizes, ["mask", "key"]), "buckets")
        small = shared if last else shared.filter(F.col("size") <= limit)
        found = (small.groupBy("mask", "key").agg(F.collect_list("print").alias("members")).select("members")
                 .mapInPandas(_spanning_links(radius), "a long, b long"))
        links = found if links is None else links.unionByName(found)
        large = shared.filter(F.col("size") > limit).select("print", F.col("mask").alias("fixed"))
        if last or large.isEmpty():
            return links.distinct()
        level, fixed = large, sorted({m % (1 << BITS) for _, m in masks})


def _rooted(distinct: DataFrame, radius: int, limit: int) -> DataFrame:
    """Distinct fingerprints with the ``root`` of their component, its smallest fingerprint."""
    roots = stored(components(near_links(distinct, radius, limit)), "roots")
    return (distinct.join(roots, F.col("print") == F.col("node"), "left")
            .withColumn("root", F.coalesce("component", "print")).drop("node", "component"))


def near_duplicates(documents: DataFrame, radius: int = 3, shingle: int = 3, key: str = "doc_id", text: str = "text",
                    limit: int = BUCKET_LIMIT) -> DataFrame:
    """One row per document: ``doc_id``, ``print`` (signed long) and ``component_id``.

    Texts are linked when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id reachable over links, the row's own
    included.  Null texts and texts without words have fingerprint 0 and are
    linked like any other.  A row with a null id takes part; its component is
    null if no other row of the component has an id.  Repeated rows and an
    empty table come back as they are.
    """
    prints = stored(documents.select(F.col(f"`{key}`").alias("doc_id"),
                                     fingerprints(shingle)(F.col(f"`{text}`").cast("string")).alias("print")), "prints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("low")), "distinct-prints")
    owned = stored(_rooted(distinct, radius, limit), "owned-prints")
    lowest = stored(owned.groupBy("root").agg(F.min("low").alias("component_id")), "lowest-ids")
    named = stored(owned.join(lowest, "root").select("print", "component_id"), "named-prints")
    return prints.join(named, "print").select("doc_id", "print", "component_id")


def keep_one(documents: DataFrame, radius: int = 3, shingle: int = 3, key: str = "doc_id",
             text: str = "text") -> DataFrame:
    """The documents with one row left of each component: that of the smallest id.

    Among rows of the same id a hash of the whole row decides.  A row without
    an id is kept only if no row of its component has one.  Unrelated texts
    that share an id all stay.  Columns stay as they are.
    """
    # Null flags tell apart rows whose values stand in different columns.
    values = [v for c in documents.columns for v in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`").cast("string"))]
    marked = documents.select(whole_rows(documents).alias("row"), F.col(f"`{key}`").alias("doc_id"),
                              F.xxhash64(*values).alias("mark"), F.col(f"`{text}`").cast("string").alias("content"))
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "mark")).alias("least")
    distinct = stored(marked.select("doc_id", "mark", fingerprints(shingle)("content").alias("print"))
                      .groupBy("print").agg(least), "distinct-prints")
    kept = stored(_rooted(distinct, radius, BUCKET_LIMIT).groupBy("root").agg(F.min("least").alias("least"))
                  .select(F.col("least.doc_id").alias("kept_id"), F.col("least.mark").alias("kept_mark")), "kept-rows")
    return (marked.join(kept, (F.col("mark") == F.col("kept_mark")) & F.col("doc_id").eqNullSafe(F.col("kept_id")),
                        "left_semi")
            .dropDuplicates(["doc_id", "mark"]).select("row.*"))
