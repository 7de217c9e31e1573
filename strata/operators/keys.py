"""Consecutive surrogate keys without a single-partition sort.

A global ``row_number()`` pulls every row into one task.  Instead the rows are
range-partitioned and sorted on the (total) order, and each is written with its
partition and its place there.  A partition's row count gives the next one's
starting offset (a table with one row per partition, broadcast), which is added
to the place.  The result equals the global numbering, for one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import scratch_path


def assign_surrogate_keys(df: DataFrame, order: list[str | Column], name: str,
                          start: int = 0, partitions: int | None = None) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order`` (which must be a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    path = scratch_path(spark, f"keys-{name}")
    # These ids hold the partition's number and, in their lower 33 bits, the row's place in it.
    (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
       .withColumn("_key_place", F.monotonically_increasing_id())
       .write.option("compression", "zstd").parquet(path))
    staged = spark.read.parquet(path).withColumns({"_key_part": F.shiftright("_key_place", 33),
                                                   "_key_place": F.col("_key_place").bitwiseAND((1 << 33) - 1)})
    counts = staged.groupBy("_key_part").agg(F.count(F.lit(1)).alias("_key_rows"))
    offsets = counts.select(
        "_key_part",
        F.coalesce(F.sum("_key_rows").over(Window.orderBy("_key_part")
                                           .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_key_offset"))
    return (staged.join(F.broadcast(offsets), "_key_part")
            .withColumn(name, (F.col("_key_place") + F.col("_key_offset") + F.lit(start + 1)).cast("bigint"))
            .drop("_key_part", "_key_place", "_key_offset"))


def max_key(df: DataFrame, name: str) -> int:
    """The highest key in use (0 for an empty table)."""
    value = df.agg(F.max(name)).first()[0]
    return int(value or 0)
