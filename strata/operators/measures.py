"""Running, rolling and trailing measures and event pairing, all as windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.keys import open_end


def running_balance(txns: DataFrame, key: list[str], day: str, amount: str,
                    out: str = "balance", day_out: str = "day_amount") -> DataFrame:
    """Sum each key's amounts per day, then accumulate over days.

    The per-day sum is a partial-then-final aggregate, so only one row per key
    and day reaches the window.  Days without activity get no row.
    """
    daily = txns.groupBy(*key, day).agg(F.sum(amount).alias(day_out))
    w = (Window.partitionBy(*key).orderBy(day)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn(out, F.sum(day_out).over(w))


def rolling_extremes_frame(bars: DataFrame, key: list[str], day: str, high: str, low: str,
                           days: int = 364) -> DataFrame:
    """Trailing extremes with one moving range frame (simple; cost grows with the frame)."""
    dn = F.unix_date(F.col(day))
    w = Window.partitionBy(*key).orderBy(dn).rangeBetween(-(days - 1), 0)
    hi = F.max(F.struct(F.col(high).alias("v"), F.col(day).alias("d"))).over(w)
    lo = F.min(F.struct(F.col(low).alias("v"), (-dn).alias("nd"))).over(w)
    return (bars.withColumn("_ext_hi", hi).withColumn("_ext_lo", lo)
            .withColumns({"high52": F.col("_ext_hi.v"), "high52_date": F.col("_ext_hi.d"),
                          "low52": F.col("_ext_lo.v"), "low52_date": F.date_from_unix_date(-F.col("_ext_lo.nd"))})
            .drop("_ext_hi", "_ext_lo"))


def rolling_extremes(bars: DataFrame, key: list[str], day: str, high: str, low: str,
                     days: int = 364) -> DataFrame:
    """Trailing ``days``-calendar-day high and low with the date of each, in linear time.

    The frame covers ``day - (days - 1)`` to ``day``; gaps shorten it.  Ties
    resolve to the latest date.  Adds high52, high52_date, low52, low52_date.

    Calendar days are cut into blocks of ``days`` per key, so every frame is a
    suffix of the previous block plus a prefix of the current one.  Prefix and
    suffix extremes are running aggregates (growing frames, one pass each)
    over key and block.  The suffix starting at ``day - (days - 1)`` is found by
    carrying the next bar's suffix back over a descending growing frame.  To
    that end, each bar goes to the block of that day as a whole, so nothing is
    joined afterwards.  Bars must be unique per key and day.

    A key thus has few bars, so its bars are brought together once and all
    windows, and a later join on the key, find them in place.
    """
    dn = F.unix_date(F.col(day))
    hi_s = F.struct(F.col(high).alias("v"), dn.alias("n"))
    lo_s = F.struct(F.col(low).alias("v"), (-dn).alias("n"))
    blk = F.floor(dn / days)
    grow = Window.unboundedPreceding, Window.currentRow
    inner = Window.partitionBy(*key, "_blk")
    data = bars.repartition(*key).withColumns({"_dn": dn, "_blk": blk, "_hs": hi_s, "_ls": lo_s})
    data = data.withColumns({
        "_pre_hi": F.max("_hs").over(inner.orderBy("_dn").rowsBetween(*grow)),
        "_pre_lo": F.min("_ls").over(inner.orderBy("_dn").rowsBetween(*grow)),
        "_suf_hi": F.max("_hs").over(inner.orderBy(F.col("_dn").desc()).rowsBetween(*grow)),
        "_suf_lo": F.min("_ls").over(inner.orderBy(F.col("_dn").desc()).rowsBetween(*grow)),
    })
    # Each bar offers its suffix at its own day and asks, at day - (days - 1), for the one starting there.
    asks, carried = F.col("_asks"), [c for c in bars.columns if c not in key]
    both = data.withColumn("_asks", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        *key, "_asks", F.when(asks, F.col("_dn") - (days - 1)).otherwise(F.col("_dn")).alias("_at"),
        *[F.when(asks, F.col(c)).alias(c) for c in [*carried, "_pre_hi", "_pre_lo"]],
        *[F.when(~asks, F.col(c)).alias(c) for c in ("_suf_hi", "_suf_lo")])
    both = both.withColumn("_blk", F.floor(F.col("_at") / days))
    back = inner.orderBy(F.col("_at").desc(), "_asks").rowsBetween(*grow)
    joined = both.withColumns({"_prev_hi": F.last("_suf_hi", ignorenulls=True).over(back),
                               "_prev_lo": F.last("_suf_lo", ignorenulls=True).over(back)}).filter(asks)
    hi = F.greatest(F.col("_pre_hi"), F.col("_prev_hi"))
    lo = F.least(F.col("_pre_lo"), F.col("_prev_lo"))
    return (joined.withColumn("_h", hi).withColumn("_l", lo)
            .withColumns({"high52": F.col("_h.v"), "high52_date": F.date_from_unix_date(F.col("_h.n")),
                          "low52": F.col("_l.v"), "low52_date": F.date_from_unix_date(-F.col("_l.n"))})
            .drop("_asks", "_at", "_blk", "_pre_hi", "_pre_lo", "_suf_hi", "_suf_lo", "_prev_hi", "_prev_lo", "_h", "_l"))


def trailing_period_sum(df: DataFrame, key: list[str], order: list[str], value: str, start: str,
                        periods: int = 4, out: str = "trailing_sum") -> DataFrame:
    """Sum of ``value`` over this and the ``periods - 1`` preceding rows of the key.

    Each sum holds from the row's ``start`` until the next row's start
    (``valid_from``, ``valid_to``; the last runs to 9999-12-31).
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return (df.withColumn(out, F.sum(value).over(w.rowsBetween(-(periods - 1), Window.currentRow)))
            .withColumn("valid_from", F.col(start))
            .withColumn("valid_to", F.coalesce(F.lead(start).over(w), open_end())))


def pair_events(df: DataFrame, key: list[str], ts: str, action: str,
                opens: str = "ACTV", closes: str = "CNCL", bucket: Column | None = None,
                ties: list[str] = ()) -> DataFrame:
    """One row per opening event, closed by the pair's next event if that one closes.

    Adds ``placed`` (the opening time) and ``removed`` (the closing time or
    NULL), plus ``_close_row`` fields of the closing event for callers that
    need them.  A close without a preceding open adds nothing.

    With ``bucket`` (a time slice such as the year), the next event is found
    within (key, bucket) and, for a bucket's last event, from the first event
    of the key's next bucket (one summary row per bucket), so one busy key is
    spread over many tasks.  ``ties`` orders events of one instant and action.
    """
    event = F.struct(*[F.col(c) for c in df.columns])
    order = [F.col(ts), F.col(action), *[F.col(c) for c in ties]]
    if bucket is None:
        w = Window.partitionBy(*key).orderBy(*order)
        paired = df.withColumn("_next", F.lead(event).over(w))
    else:
        b = df.withColumn("_pb", bucket)
        local = Window.partitionBy(*key, "_pb").orderBy(*order)
        b = b.withColumn("_next_local", F.lead(event).over(local))
        firsts = b.groupBy(*key, "_pb").agg(F.min_by(event, F.struct(*order)).alias("_first"))
        following = firsts.select(*key, "_pb", F.lead("_first").over(Window.partitionBy(*key).orderBy("_pb"))
                                  .alias("_next_bucket"))
        paired = (b.join(following, [*key, "_pb"], "left")
                  .withColumn("_next", F.coalesce(F.col("_next_local"), F.col("_next_bucket")))
                  .drop("_pb", "_next_local", "_next_bucket"))
    return (paired.filter(F.col(action) == opens)
            .withColumns({
                "placed": F.col(ts),
                "removed": F.when(F.col("_next")[action] == closes, F.col("_next")[ts]),
                "_close_row": F.when(F.col("_next")[action] == closes, F.col("_next")),
            }).drop("_next"))
