"""Turning timestamped states into type-2 versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.keys import open_end


def _cols(cols):
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_per_key(df: DataFrame, key: list[str], order: list[str | Column]) -> DataFrame:
    """Keep the row of each key that comes last in ``order`` (give descending columns)."""
    w = Window.partitionBy(*key).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def fill_forward(df: DataFrame, key: list[str], order: list[str | Column], cols: list[str],
                 base: str = "previous", bucket: Column | None = None) -> DataFrame:
    """Complete partial updates of each key.

    ``base="previous"`` fills a NULL with the last known value; ``base="first"``
    fills it from the key's first event only, so a later update does not carry
    into the next one.

    With ``bucket`` (a time slice of the order, such as the year), the
    previous-value fill runs in two phases so one busy key is spread over many
    tasks: a running fill per (key, bucket), then each bucket's carry-in from
    the last values of the key's earlier buckets (one summary row per bucket).
    """
    order_cols = _cols(order)
    w = (Window.partitionBy(*key).orderBy(*order_cols)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    if base == "first":
        return df.withColumns({c: F.coalesce(F.col(c), F.first(F.col(c)).over(w)) for c in cols})
    if base != "previous":
        raise ValueError("base must be 'previous' or 'first'")
    if bucket is None:
        return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(w) for c in cols})
    b = df.withColumn("_fb", bucket)
    local = (Window.partitionBy(*key, "_fb").orderBy(*order_cols)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    b = b.withColumns({f"_loc_{c}": F.last(F.col(c), ignorenulls=True).over(local) for c in cols})
    # A bucket's running values at its last row are its last known values: one summary row per bucket.
    summary = b.groupBy(*key, "_fb").agg(
        F.max_by(F.struct(*[F.col(f"_loc_{c}").alias(c) for c in cols]), F.struct(*order_cols)).alias("_sum"))
    before = Window.partitionBy(*key).orderBy("_fb").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*key, "_fb", *[F.last(F.col("_sum")[c], ignorenulls=True).over(before).alias(f"_car_{c}")
                                          for c in cols])
    out = b.join(carry, [*key, "_fb"], "left")
    return (out.withColumns({c: F.coalesce(F.col(f"_loc_{c}"), F.col(f"_car_{c}")) for c in cols})
            .drop("_fb", *[f"_loc_{c}" for c in cols], *[f"_car_{c}" for c in cols]))


def last_state_per_day(df: DataFrame, key: list[str], ts: str, order: list[str | Column],
                       day: str = "effectivedate") -> DataFrame:
    """One state per key and calendar day: the day's last; ``day`` gets the date."""
    dated = df.withColumn(day, F.to_date(F.col(ts)))
    desc = [(F.col(c) if isinstance(c, str) else c).desc() for c in order]
    return latest_per_key(dated, key + [day], desc)


def build_scd2(df: DataFrame, key: list[str], start: str = "effectivedate",
               end: str = "enddate", current: str = "iscurrent") -> DataFrame:
    """Each version ends where the next one of its key starts; the last is open and current."""
    w = Window.partitionBy(*key).orderBy(F.col(start))
    return (df.withColumn(end, F.coalesce(F.lead(start).over(w), open_end()))
            .withColumn(current, F.col(end) == open_end()))
