"""Small helpers shared by the operators: stored steps and stable row hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write one step to the shared scratch folder and read it back.

    This cuts the lineage, so a lost executor costs one task and never a
    recomputation whose rows could be numbered or split differently.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def key_text(key: str | Column) -> Column:
    """A key of any type as text; null keys share the empty text."""
    column = F.col(key) if isinstance(key, str) else key
    return F.coalesce(column.cast("string"), F.lit(""))


def whole_rows(df: DataFrame) -> Column:
    """All columns as one struct, so added columns cannot clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])
