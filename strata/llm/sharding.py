"""Rendezvous hashing of record keys over weighted shards.

Every shard draws a score from a hash of its number and the record's key, and
the highest score wins.  A record's shard therefore depends on its key and the
shard weights alone.  When a shard is added, a record either stays where it is
or moves into the new shard; no record moves between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import key_text, stored


def rendezvous_shard(key: str | Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a key; shares follow the weights.

    The key is hashed as text, so an integer key keeps its shard when a table
    stores it with another width.  Null keys count as the empty text.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    text = key_text(key)
    scores = []
    for shard, weight in enumerate(weights):
        # 52 hash bits, so the uniform draw lies strictly between 0 and 1.
        draw = (F.shiftrightunsigned(F.xxhash64(F.lit(f"shard-{shard}"), text), 12) + F.lit(0.5)) / F.lit(2.0 ** 52)
        scores.append(F.struct((F.lit(-float(weight)) / F.log(draw)).alias("score"), F.lit(-shard).alias("order")))
    return (-F.array_max(F.array(*scores))["order"]).cast("int")


def with_shards(rows: DataFrame, key: str, weights: Sequence[float], name: str = "shard") -> DataFrame:
    """Add each row's shard under ``name``, replacing a column of that name.

    Needs no shuffle, so it suits rows that carry whole texts.
    """
    return rows.withColumn(name, rendezvous_shard(F.col(f"`{key}`"), weights))


def shard_manifest(documents: DataFrame, weights: Sequence[float], added: float = 1.0,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """One line per row: its size, checksum, shard and place within the shard.

    ``size`` is the text's UTF-8 length plus one; a null text has no bytes, so
    its size is 1 and its checksum that of empty text.  ``slot`` numbers a
    shard's rows from 0 without gaps.  ``grown_shard`` is the shard the row
    would have if one more shard of weight ``added`` joined.  Repeated rows
    each get a slot of their own.  An empty table gives an empty manifest.

    Slots come from two levels: rows are numbered within the part that one
    task wrote, and each part starts where the parts before it end.  No task
    ever holds a whole shard.
    """
    source = documents.select(F.col(f"`{key}`").alias("doc_id"),
                              F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("content"))
    parts = stored(source.select(
        "doc_id",
        (F.octet_length("content") + 1).cast("bigint").alias("size"),
        F.crc32(F.encode("content", "UTF-8")).alias("text_crc32"),
        rendezvous_shard("doc_id", weights).alias("shard"),
        rendezvous_shard("doc_id", [*weights, added]).alias("grown_shard"),
        F.spark_partition_id().alias("part")), "shard-parts")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
              .select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (parts.withColumn("place", F.row_number().over(within) - 1)
            .join(starts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("start") + F.col("place")).cast("bigint").alias("slot"), "grown_shard"))
