"""Change-data-capture merges: newest change per key, type-2 merges and snapshot diffs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import open_end
from strata.operators.keyed import restrict
from strata.operators.keys import assign_surrogate_keys, max_key
from strata.operators.versions import latest_per_key


def latest_change(changes: DataFrame, key: list[str], seq: str = "cdc_dsn") -> DataFrame:
    """The change with the highest sequence number per key."""
    return latest_per_key(changes, key, [F.col(seq).desc()])


def merge_scd2(stored: DataFrame, new_versions: DataFrame, key: str, sk: str, batch_date: dt.date,
               columns: list[str], size: int | None = None, start: str = "effectivedate", end: str = "enddate",
               current: str = "iscurrent") -> DataFrame:
    """Closed and new versions of one change batch for a type-2 dimension.

    ``new_versions`` holds one current version per changed key, valid from the
    batch date.  Each gets a fresh surrogate key continuing after the highest
    stored one (numbered by ``key``); the stored current version of each such
    key is closed on the batch date.  Only these rows are returned: readers take
    the newest row per surrogate key.  ``size`` bounds the number of changed keys, if known.
    """
    new = (new_versions.withColumns({start: F.lit(batch_date), end: open_end(), current: F.lit(True)}))
    new = assign_surrogate_keys(new, [key], sk, start=max_key(stored, sk))
    closed = (restrict(stored.filter(F.col(current)), new, [key], size=size)
              .withColumns({end: F.lit(batch_date), current: F.lit(False)}))
    return closed.select(*columns).unionByName(new.select(*columns))


def diff_snapshot(stored: DataFrame, snapshot: DataFrame, key: str, tracked: list[str],
                  carried: list[str], seen: dict[str, object], changed: dict[str, object]) -> DataFrame:
    """Merge a full snapshot into stored rows, one row per key, comparing NULL equal to NULL.

    Keys in the snapshot take its ``tracked`` and ``carried`` values and the
    ``seen`` values; those that are new or differ in a tracked column also take
    the ``changed`` values.  Keys missing from the snapshot keep their stored row.
    """
    others = [c for c in stored.columns if c != key]
    s = stored.select(key, F.lit(True).alias("_stored"), *[F.col(c).alias(f"_s_{c}") for c in others])
    j = snapshot.withColumn("_in_snap", F.lit(True)).join(s, key, "full")
    present = F.coalesce(F.col("_in_snap"), F.lit(False))
    same = reduce(lambda a, c: a & c, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in tracked])
    new_or_changed = F.col("_stored").isNull() | ~same
    out = {c: F.when(present, F.col(c)).otherwise(F.col(f"_s_{c}")) for c in tracked + carried}
    out.update({c: F.when(present, F.lit(v)).otherwise(F.col(f"_s_{c}")) for c, v in seen.items()})
    out.update({c: F.when(present & new_or_changed, F.lit(v)).otherwise(F.col(f"_s_{c}"))
                for c, v in changed.items()})
    return j.select(key, *[v.alias(k) for k, v in out.items()])
