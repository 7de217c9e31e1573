"""Restricting a large table to few keys without shuffling it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to so many keys are sent to every task; beyond, both sides are shuffled.
BROADCAST_KEYS = 1_000_000


def restrict(rows: DataFrame, keys: DataFrame, on: list[str], how: str = "left_semi", size: int | None = None,
             limit: int = BROADCAST_KEYS) -> DataFrame:
    """The rows whose key is in ``keys`` (``left_semi``), or is not (``left_anti``).

    ``size`` is the number of keys, or more, if known; else the distinct keys
    are counted first.  So a change batch of any size works: a small one costs
    a scan of ``rows``, a large one a shuffle join.
    """
    wanted = keys.select(*on)
    if size is None:
        wanted = wanted.distinct()
        size = wanted.count()
    return rows.join(F.broadcast(wanted) if size <= limit else wanted, on, how)
