"""Joins against versioned dimensions.

A join compares each fact with the versions of its key, which is fast while a
key has few of them.  If some key has very many, a sweep over time takes its
place: facts and version starts are merged into one sorted sequence per key
and month, and the latest version is carried forward.  Both give the same rows.
A dimension with few versions in all is sent to every task, so that the facts
stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.versions import fill_forward

#: A key with more versions than this is swept, not compared.
COMPARED_VERSIONS = 1000
#: Up to so many versions are sent to every task.
BROADCAST_VERSIONS = 250_000


def _versions(dim: DataFrame, key: str) -> tuple[int, int]:
    """How many versions there are, in all and of the key that has most."""
    total, most = dim.groupBy(key).count().agg(F.sum("count"), F.max("count")).first()
    return total or 0, most or 0


def point_in_time_join(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                       at: str | Column, carry: dict[str, str], how: str = "inner",
                       start: str = "effectivedate", end: str = "enddate", sweep: bool | None = None) -> DataFrame:
    """Attach the dimension version valid at ``at`` (start <= at < end).

    Planned as an equi-join on the key with the validity range as a residual
    condition, so it stays a hash or sort-merge join.  ``carry`` maps dimension
    columns to output names.  ``sweep`` says whether to sweep over time
    instead; by default, that is done if some key has very many versions.  It
    needs versions that don't overlap.
    """
    at_col = F.col(at) if isinstance(at, str) else at
    total, most = _versions(dim, dim_key) if sweep is None else (None, 0)
    if sweep or most > COMPARED_VERSIONS:
        return sweep_join(facts, dim, fact_key, dim_key, at_col, carry, how, start, end)
    d = dim.select(F.col(dim_key).alias("_pit_key"), F.col(start).alias("_pit_start"),
                   F.col(end).alias("_pit_end"), *[F.col(s).alias(t) for s, t in carry.items()])
    cond = ((F.col(fact_key) == F.col("_pit_key")) & (F.col("_pit_start") <= at_col)
            & (at_col < F.col("_pit_end")))
    if total is not None and total <= BROADCAST_VERSIONS:
        d = F.broadcast(d)
    return facts.join(d, cond, how).drop("_pit_key", "_pit_start", "_pit_end")


def sweep_join(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, at: Column, carry: dict[str, str],
               how: str = "inner", start: str = "effectivedate", end: str = "enddate") -> DataFrame:
    """``point_in_time_join`` in one pass over each key's facts and versions in order of time.

    Sequences are cut by month, so that a busy key is spread over many tasks;
    a month starts with the version that the months before it leave open.
    """
    fact, version = F.struct(*facts.columns), F.struct(F.col(end).alias("_end"), *[F.col(s).alias(t) for s, t in carry.items()])
    asked = facts.select(F.col(fact_key).alias("_key"), at.cast("timestamp_ntz").alias("_time"), fact.alias("_fact"))
    opened = (dim.filter(F.col(dim_key).isNotNull() & (F.col(start) < F.col(end)))
              .select(F.col(dim_key).alias("_key"), F.col(start).cast("timestamp_ntz").alias("_time"), version.alias("_version")))
    dated = F.col("_key").isNotNull() & F.col("_time").isNotNull()
    both = (opened.withColumn("_asks", F.lit(False))
            .unionByName(asked.filter(dated).withColumn("_asks", F.lit(True)), allowMissingColumns=True))
    filled = fill_forward(both, ["_key"], ["_time", "_asks"], ["_version"], bucket=F.trunc("_time", "month")).filter("_asks")
    valid = F.when(F.col("_time") < F.col("_version._end"), F.col("_version"))
    if how == "left":
        filled = filled.unionByName(asked.filter(~dated), allowMissingColumns=True)
    else:
        filled = filled.filter(valid.isNotNull())
    return filled.select("_fact.*", *[valid[name].alias(name) for name in carry.values()])


def current_version_join(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                         carry: dict[str, str], how: str = "inner",
                         current: str = "iscurrent") -> DataFrame:
    """Attach the current version of each key."""
    d = dim.filter(F.col(current)).select(F.col(dim_key).alias("_cv_key"),
                                          *[F.col(s).alias(t) for s, t in carry.items()])
    return facts.join(d, F.col(fact_key) == F.col("_cv_key"), how).drop("_cv_key")


def intersect_versions(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                       carry: dict[str, str], start: str = "effectivedate",
                       end: str = "enddate", sweep: bool | None = None) -> DataFrame:
    """Split child versions at their parent's version boundaries.

    One row per overlap of a child version with a parent version of the key it
    points to: it starts at the later start and ends at the earlier end.
    Periods with no parent version are left out.  ``sweep`` is that of
    ``point_in_time_join``.
    """
    p = parent.select(F.col(parent_key).alias("_iv_key"), F.col(start).alias("_iv_start"),
                      F.col(end).alias("_iv_end"), *[F.col(s).alias(t) for s, t in carry.items()])
    cond = ((F.col(child_key) == F.col("_iv_key")) & (F.col(start) < F.col("_iv_end"))
            & (F.col("_iv_start") < F.col(end)))
    if sweep or sweep is None and _versions(parent, parent_key)[1] > COMPARED_VERSIONS:
        joined = _swept_overlaps(child, p, child_key, start, end)
    else:
        joined = child.join(p, cond)
    return (joined.withColumn(start, F.greatest(F.col(start), F.col("_iv_start")))
            .withColumn(end, F.least(F.col(end), F.col("_iv_end")))
            .drop("_iv_key", "_iv_start", "_iv_end"))


def _swept_overlaps(child: DataFrame, parent: DataFrame, child_key: str, start: str, end: str) -> DataFrame:
    """Child versions with each parent version they overlap.

    The parent version that a child starts in is found by a sweep.  The others
    start within the child, so both sides meet by the months in which they do.
    """
    first = sweep_join(child.filter(F.col(start) < F.col(end)), parent, child_key, "_iv_key", F.col(start),
                       {c: c for c in parent.columns}, start="_iv_start", end="_iv_end")
    # No month after a parent's last start can hold one.
    latest = parent.groupBy(F.col("_iv_key").alias("_last_key")).agg(F.max("_iv_start").alias("_last_start"))
    until = F.least(F.col(end), F.col("_last_start"))
    months = F.sequence(F.trunc(start, "month"), F.trunc(until, "month"), F.expr("interval 1 month"))
    spread = (child.join(latest, (F.col(child_key) == F.col("_last_key")) & (F.col(start) < F.col("_last_start")))
              .filter(F.col(start) < F.col(end)).withColumn("_month", F.explode(months)).drop("_last_key", "_last_start"))
    starts = parent.filter(F.col("_iv_start") < F.col("_iv_end")).withColumn("_iv_month", F.trunc("_iv_start", "month"))
    within = ((F.col(child_key) == F.col("_iv_key")) & (F.col("_month") == F.col("_iv_month"))
              & (F.col(start) < F.col("_iv_start")) & (F.col("_iv_start") < F.col(end)))
    return first.unionByName(spread.join(starts, within).drop("_month", "_iv_month"))


def alias_table(companies: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """(kind, value) aliases of entities: their number as text and their exact names.

    Each alias keeps the number of distinct ids it names and the smallest one.
    """
    ids = companies.select(F.lit("id").alias("alias_kind"),
                           F.col(id_col).cast("string").alias("alias_value"), F.col(id_col).alias("_aid"))
    names = companies.filter(F.col(name_col).isNotNull()).select(
        F.lit("name").alias("alias_kind"), F.col(name_col).alias("alias_value"), F.col(id_col).alias("_aid"))
    return (ids.unionByName(names).groupBy("alias_kind", "alias_value")
            .agg(F.count_distinct("_aid").alias("alias_ids"), F.min("_aid").alias("alias_id")))


def resolve_alternate_key(df: DataFrame, ref: str, aliases: DataFrame, out: str = "companyid") -> DataFrame:
    """Resolve a column holding either an entity number or an exact name.

    All-digit references are compared as numbers, the rest as names, through
    one equi-join on (kind, value) instead of an OR join.  Adds ``out`` (NULL
    unless exactly one entity matches) and ``ref_status``.
    """
    r = F.col(ref)
    digits = r.rlike("^[0-9]+$")
    keyed = df.withColumns({
        "_ref_kind": F.when(digits, F.lit("id")).otherwise(F.lit("name")),
        "_ref_value": F.when(digits, r.try_cast("bigint").cast("string")).otherwise(r),
    })
    joined = keyed.join(aliases, (F.col("_ref_kind") == F.col("alias_kind"))
                        & (F.col("_ref_value") == F.col("alias_value")), "left")
    return (joined.withColumns({
        out: F.when(F.col("alias_ids") == 1, F.col("alias_id")),
        "ref_status": F.when(F.col("alias_ids").isNull(), F.lit("unresolved"))
                       .when(F.col("alias_ids") == 1, F.lit("resolved")).otherwise(F.lit("ambiguous")),
    }).drop("_ref_kind", "_ref_value", "alias_kind", "alias_value", "alias_ids", "alias_id"))
