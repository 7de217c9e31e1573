"""Linking people across sources on normalised name and address fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import match_key
from strata.operators.versions import latest_per_key

# Field pairs (left, right) that identify the same person; the second address
# line treats NULL as empty.
PERSON_FIELDS = [("lastname", "lastname"), ("firstname", "firstname"),
                 ("addressline1", "addressline1"), ("addressline2", "addressline2"),
                 ("postalcode", "postalcode")]


def person_key(df: DataFrame, fields: list[str], prefix: str) -> DataFrame:
    """Add upper-cased matching columns ``prefix0..4`` for the given fields."""
    return df.withColumns({f"{prefix}{i}": match_key(F.col(c), null_as_empty=(i == 3))
                           for i, c in enumerate(fields)})


def match_entities(left: DataFrame, right: DataFrame, left_fields: list[str], right_fields: list[str],
                   carry: dict[str, str], pick: str) -> DataFrame:
    """Left join ``left`` to at most one ``right`` row matching on all fields.

    The right side is first reduced to one row per matching key (the smallest
    ``pick``), so the join never multiplies left rows.
    """
    r = person_key(right, right_fields, "_mr")
    keys = [f"_mr{i}" for i in range(len(right_fields))]
    r = latest_per_key(r, keys, [F.col(pick).asc()]).select(
        *keys, *[F.col(s).alias(t) for s, t in carry.items()])
    lk = person_key(left, left_fields, "_ml")
    cond = None
    for i in range(len(left_fields)):
        c = F.col(f"_ml{i}") == F.col(f"_mr{i}")
        cond = c if cond is None else cond & c
    joined = lk.join(r, cond, "left")
    return joined.drop(*[f"_ml{i}" for i in range(len(left_fields))], *keys)


def flag_matches(left: DataFrame, right: DataFrame, left_fields: list[str], right_fields: list[str],
                 out: str) -> DataFrame:
    """Add boolean ``out``: some ``right`` row matches on all fields."""
    r = person_key(right, right_fields, "_mr")
    keys = [f"_mr{i}" for i in range(len(right_fields))]
    r = r.select(*keys).distinct().withColumn("_hit", F.lit(True))
    lk = person_key(left, left_fields, "_ml")
    cond = None
    for i in range(len(left_fields)):
        c = F.col(f"_ml{i}") == F.col(f"_mr{i}")
        cond = c if cond is None else cond & c
    return (lk.join(r, cond, "left").withColumn(out, F.coalesce(F.col("_hit"), F.lit(False)))
            .drop("_hit", *keys, *[f"_ml{i}" for i in range(len(left_fields))]))
