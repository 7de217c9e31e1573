"""Integer date and time keys and their calendar constants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open end of a current version.
OPEN_END = dt.date(9999, 12, 31)


def open_end() -> Column:
    return F.lit(OPEN_END)


def date_key(c: Column) -> Column:
    """A date (or timestamp) as the integer yyyymmdd."""
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def time_key(c: Column) -> Column:
    """The time of day of a timestamp as the integer hhmmss (00:03:04 is 304)."""
    return (F.hour(c) * 10000 + F.minute(c) * 100 + F.second(c)).cast("int")


def key_to_date(c: Column) -> Column:
    """An integer yyyymmdd key back to a date."""
    return F.make_date((c / 10000).cast("int"), ((c / 100) % 100).cast("int"), (c % 100).cast("int"))


def tie_key(cols: list[str]) -> Column:
    """A deterministic order among rows that tie on everything else: MD5 of their values.

    Rows with equal values get equal keys, so whichever comes first gives the
    same result.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.md5(F.concat_ws("\u001f", *parts))


def tie_key_sql(cols: list[str], prefix: str = "") -> str:
    """``tie_key`` as a DuckDB SQL expression."""
    parts = ", ".join(f"coalesce(CAST({prefix}{c} AS VARCHAR), chr(0))" for c in cols)
    return f"md5(concat_ws(chr(31), {parts}))"
