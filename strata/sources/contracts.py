"""Feed contracts: rules a row must satisfy before any job loads it.

A rule is a name and a boolean Column that is true when the row breaks it.
``broken_rules`` evaluates all rules of a feed in one projection and returns
the names of the broken ones, in rule order; a rule that evaluates to NULL
passes.  ``split`` turns that into accepted and rejected rows without a second
scan of the input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.actions import ACTION_TYPES, flat_select_sql, staged_actions
from strata.sources.feeds import CDC_FEEDS, FEEDS, HISTORY_ONLY, Feeds

# Columns each feed promises to fill; a row missing one breaks its contract.
REQUIRED = {
    "finwire": ["filename", "lineno", "line"],
    "hr_employees": ["employeeid", "managerid", "employeefirstname", "employeelastname"],
    "prospects": ["agencyid", "lastname", "firstname", "city", "state", "batchid"],
    "trade_history": ["th_t_id", "th_dts", "th_st_id"],
    "customer_actions": ["actiontype", "actionts", "customer"],
    "customer_cdc": ["c_id", "c_tax_id", "c_l_name", "c_f_name", "c_dob", "c_adline1",
                     "c_zipcode", "c_city", "c_state_prov", "c_lcl_tx_id", "c_nat_tx_id",
                     "batchid", "cdc_flag", "cdc_dsn"],
    "account_cdc": ["ca_id", "ca_b_id", "ca_c_id", "batchid", "cdc_flag", "cdc_dsn"],
    "trades": ["t_id", "t_dts", "t_st_id", "t_tt_id", "t_s_symb", "t_ca_id", "t_exec_name", "batchid"],
    "cash_transactions": ["ct_ca_id", "ct_dts", "ct_amt", "ct_name", "batchid"],
    "holding_history": ["hh_h_t_id", "hh_t_id", "hh_before_qty", "hh_after_qty", "batchid"],
    "watch_history": ["w_c_id", "w_s_symb", "w_dts", "batchid"],
    "daily_market": ["dm_date", "dm_s_symb", "dm_close", "dm_high", "dm_low", "dm_vol", "batchid"],
}

# Change flags a change row may carry: insert and update.
CDC_FLAGS = ["I", "U"]

# Natural key of each change feed, as written in the rejected-row report.
CDC_NATURAL_KEYS = {
    "customer_cdc": ["c_id"],
    "account_cdc": ["ca_id"],
    "trades": ["t_id"],
    "cash_transactions": ["ct_ca_id"],
    "holding_history": ["hh_t_id"],
    "watch_history": ["w_c_id", "w_s_symb"],
    "daily_market": ["dm_s_symb", "dm_date"],
}


def broken_rules(rules: list[tuple[str, Column]]) -> Column:
    """Names of the broken rules, in order; NULL-valued rules pass."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def split(df: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected-with-``broken``) rows of ``df``."""
    tagged = df.withColumn("broken", broken_rules(rules))
    return (tagged.filter(F.size("broken") == 0).drop("broken"),
            tagged.filter(F.size("broken") > 0))


def action_rules() -> list[tuple[str, Column]]:
    """Staging rules of flattened customer actions (see ``staged_actions``)."""
    new = F.col("actiontype") == "NEW"

    def required_for_new(c: str) -> tuple[str, Column]:
        return c, new & F.col(c).isNull()

    return [
        ("actiontype", ~F.col("actiontype").isin(*ACTION_TYPES)),
        ("actionts", F.col("actionts").isNull()),
        ("c_id", F.col("c_id") < 0),
        ("c_tier", F.col("raw_c_tier").isNotNull()
         & (F.col("c_tier").isNull() | (F.col("c_tier") < 0) | (F.col("c_tier") > 9))),
        *[required_for_new(c) for c in
          ("c_tax_id", "c_l_name", "c_f_name", "c_adline1", "c_zipcode", "c_city", "c_state_prov")],
        ("c_dob", new & F.col("c_dob").isNull()),
        ("ca_tax_st", new & (F.col("ca_tax_st").isNull() | (F.col("ca_tax_st") < 0))),
        ("ca_b_id", new & (F.col("ca_b_id").isNull() | (F.col("ca_b_id") < 0))),
    ]


def trade_rules() -> list[tuple[str, Column]]:
    """Staging rules of trade rows: non-negative ids and amounts, amounts only when completed."""
    done = F.col("t_st_id") == "CMPT"

    def amount(c: str) -> tuple[str, Column]:
        return c, F.when(done, F.col(c) < 0).otherwise(F.col(c).isNotNull())

    return [
        ("t_id", F.col("t_id") < 0),
        ("t_is_cash", ~F.col("t_is_cash").isin(0, 1)),
        ("t_qty", F.col("t_qty") < 0),
        ("t_bid_price", F.col("t_bid_price") < 0),
        ("t_ca_id", F.col("t_ca_id") < 0),
        amount("t_trade_price"), amount("t_chrg"), amount("t_comm"), amount("t_tax"),
    ]


def cdc_flag_rule() -> tuple[str, Column]:
    """A change row of batch 2 or later must be flagged exactly I or U."""
    return "cdc_flag", (F.col("batchid") >= 2) & ~F.coalesce(F.col("cdc_flag").isin(*CDC_FLAGS), F.lit(False))


def required_rules(feed: str) -> list[tuple[str, Column]]:
    return [(c, F.col(c).isNull()) for c in REQUIRED[feed]]


def feed_rules(feed: str) -> list[tuple[str, Column]]:
    """The contract of one feed as used when staging it."""
    if feed == "trades":
        return trade_rules() + [cdc_flag_rule()]
    if feed == "customer_actions":
        return action_rules()
    if feed in CDC_FEEDS:
        return [cdc_flag_rule()]
    return required_rules(feed)


def validate_customer_actions(actions: DataFrame) -> DataFrame:
    """Rejected actions with the names of the rules they break."""
    _, rejected = split(staged_actions(actions), action_rules())
    return rejected.select("actiontype", F.col("raw_actionts").alias("actionts"), "c_id", "ca_id", "broken")


def accepted_actions(actions: DataFrame) -> DataFrame:
    accepted, _ = split(staged_actions(actions), action_rules())
    return accepted


def validate_trades(trades: DataFrame) -> DataFrame:
    """Rejected trade rows of every batch with the names of the rules they break."""
    _, rejected = split(trades, trade_rules())
    return rejected.select("t_id", "batchid", "cdc_dsn", "t_st_id", "broken")


def accepted_trades(trades: DataFrame) -> DataFrame:
    """Trade rows passing the trade contract and, for change batches, carrying I or U."""
    accepted, _ = split(trades, trade_rules() + [cdc_flag_rule()])
    return accepted


def natural_key_text(feed: str) -> Column:
    parts = []
    for c in CDC_NATURAL_KEYS[feed]:
        col = F.col(c)
        parts.append(F.date_format(col, "yyyy-MM-dd") if c == "dm_date" else col.cast("string"))
    return F.concat_ws("|", *parts) if len(parts) > 1 else parts[0]


def validate_cdc_flags(feeds: Feeds) -> DataFrame:
    """Change rows whose flag is neither I nor U, per feed."""
    frames = []
    for feed in CDC_FEEDS:
        df = feeds.table(feed).filter(F.col("batchid") >= 2)
        bad = df.filter(~F.coalesce(F.col("cdc_flag").isin(*CDC_FLAGS), F.lit(False)))
        frames.append(bad.select(F.lit(feed).alias("feed"), F.col("batchid").cast("int"),
                                 F.col("cdc_dsn").cast("bigint"), "cdc_flag",
                                 natural_key_text(feed).alias("natural_key")))
    return reduce(DataFrame.unionByName, frames)


def _with_batch(feeds: Feeds, feed: str) -> DataFrame:
    df = feeds.table(feed)
    if "batchid" not in df.columns:
        df = df.withColumn("batchid", F.lit(1))
    return df


def stage_counts(feeds: Feeds) -> DataFrame:
    """Rows read, accepted and rejected per feed and batch, in one pass per feed."""
    frames = []
    for feed in FEEDS:
        df = _with_batch(feeds, feed)
        if feed == "customer_actions":
            df = staged_actions(feeds.table(feed)).withColumn("batchid", F.lit(1))
        bad = F.size(broken_rules(feed_rules(feed))) > 0
        frames.append(df.groupBy(F.col("batchid").cast("int").alias("batchid")).agg(
            F.count(F.lit(1)).alias("rows_read"), F.count_if(bad).alias("rows_rejected"))
            .select(F.lit(feed).alias("feed"), "batchid", "rows_read",
                    (F.col("rows_read") - F.col("rows_rejected")).alias("rows_accepted"), "rows_rejected"))
    return reduce(DataFrame.unionByName, frames)


def staged_rows(rows: DataFrame, feed: str) -> DataFrame:
    """A feed's rows with the rules they break (``broken``) and whether there are none (``accepted``)."""
    if feed == "customer_actions":
        rows = staged_actions(rows)
    return rows.withColumn("broken", broken_rules(feed_rules(feed))).withColumn("accepted", F.size("broken") == 0)


def rejected_rows(staged: DataFrame, feed: str, batch: int) -> DataFrame:
    """The staged rows that break a rule, as (feed, batchid, row as JSON, broken rules)."""
    values = F.struct(*[c for c in staged.columns if c not in ("broken", "accepted")])
    return staged.filter(~F.col("accepted")).select(F.lit(feed).alias("feed"), F.lit(batch).alias("batchid"),
                                                    F.to_json(values).alias("row"), "broken")


def repeated_rows(feeds: Feeds) -> DataFrame:
    """Rows, distinct rows (all columns, NULL equal to NULL) and repeats per feed and batch."""
    frames = []
    for feed in FEEDS:
        df = _with_batch(feeds, feed)
        groups = df.groupBy(*df.columns).count()
        frames.append(groups.groupBy(F.col("batchid").cast("int").alias("batchid")).agg(
            F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(feed).alias("feed"), "batchid", F.col("rows").cast("bigint"),
                    "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated")))
    return reduce(DataFrame.unionByName, frames)


# Trade rows breaking the trade contract, in DuckDB SQL over the raw ``trades`` table.
REJECTED_TRADES_SQL = """
SELECT t_id, batchid, cdc_dsn, t_st_id, broken FROM (
  SELECT t_id, batchid, cdc_dsn, t_st_id,
         list_filter([
           CASE WHEN t_id < 0 THEN 't_id' END,
           CASE WHEN t_is_cash NOT IN (0, 1) THEN 't_is_cash' END,
           CASE WHEN t_qty < 0 THEN 't_qty' END,
           CASE WHEN t_bid_price < 0 THEN 't_bid_price' END,
           CASE WHEN t_ca_id < 0 THEN 't_ca_id' END,
           CASE WHEN (t_st_id = 'CMPT' AND t_trade_price < 0) OR (t_st_id <> 'CMPT' AND t_trade_price IS NOT NULL) THEN 't_trade_price' END,
           CASE WHEN (t_st_id = 'CMPT' AND t_chrg < 0) OR (t_st_id <> 'CMPT' AND t_chrg IS NOT NULL) THEN 't_chrg' END,
           CASE WHEN (t_st_id = 'CMPT' AND t_comm < 0) OR (t_st_id <> 'CMPT' AND t_comm IS NOT NULL) THEN 't_comm' END,
           CASE WHEN (t_st_id = 'CMPT' AND t_tax < 0) OR (t_st_id <> 'CMPT' AND t_tax IS NOT NULL) THEN 't_tax' END
         ], lambda x: x IS NOT NULL) AS broken
  FROM trades)
WHERE len(broken) > 0
"""

# Change rows of batches 2 and 3 flagged neither I nor U, in DuckDB SQL over the change feeds.
BAD_CDC_FLAGS_SQL = """
SELECT 'customer_cdc' AS feed, batchid, cdc_dsn, cdc_flag, CAST(c_id AS VARCHAR) AS natural_key
  FROM customer_cdc WHERE batchid IN (2, 3) AND cdc_flag IS DISTINCT FROM 'I' AND cdc_flag IS DISTINCT FROM 'U'
UNION ALL
SELECT 'account_cdc', batchid, cdc_dsn, cdc_flag, CAST(ca_id AS VARCHAR)
  FROM account_cdc WHERE batchid IN (2, 3) AND cdc_flag IS DISTINCT FROM 'I' AND cdc_flag IS DISTINCT FROM 'U'
UNION ALL
SELECT 'trades', batchid, cdc_dsn, cdc_flag, CAST(t_id AS VARCHAR)
  FROM trades WHERE batchid IN (2, 3) AND cdc_flag IS DISTINCT FROM 'I' AND cdc_flag IS DISTINCT FROM 'U'
UNION ALL
SELECT 'cash_transactions', batchid, cdc_dsn, cdc_flag, CAST(ct_ca_id AS VARCHAR)
  FROM cash_transactions WHERE batchid IN (2, 3) AND cdc_flag IS DISTINCT FROM 'I' AND cdc_flag IS DISTINCT FROM 'U'
UNION ALL
SELECT 'holding_history', batchid, cdc_dsn, cdc_flag, CAST(hh_t_id AS VARCHAR)
  FROM holding_history WHERE batchid IN (2, 3) AND cdc_flag IS DISTINCT FROM 'I' AND cdc_flag IS DISTINCT FROM 'U'
UNION ALL
SELECT 'watch_history', batchid, cdc_dsn, cdc_flag, CAST(w_c_id AS VARCHAR) || '|' || w_s_symb
  FROM watch_history WHERE batchid IN (2, 3) AND cdc_flag IS DISTINCT FROM 'I' AND cdc_flag IS DISTINCT FROM 'U'
UNION ALL
SELECT 'daily_market', batchid, cdc_dsn, cdc_flag, dm_s_symb || '|' || strftime(dm_date, '%Y-%m-%d')
  FROM daily_market WHERE batchid IN (2, 3) AND cdc_flag IS DISTINCT FROM 'I' AND cdc_flag IS DISTINCT FROM 'U'
"""


# Rows, distinct rows and repeats per feed and batch, in DuckDB SQL over the twelve feeds.
REPEATED_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, {'CAST(batchid AS INTEGER)' if feed not in HISTORY_ONLY else '1'} AS batchid,
               CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
               CAST(sum(c) - count(*) AS BIGINT) AS repeated
        FROM (SELECT *, count(*) AS c FROM {feed} GROUP BY ALL) GROUP BY 2"""
    for feed in FEEDS)


# True when a flattened action (with ``raw_tier``) breaks a staging rule, as a DuckDB SQL expression.
ACTION_BROKEN_SQL = (
    "(actiontype NOT IN ('NEW', 'ADDACCT', 'UPDCUST', 'UPDACCT', 'CLOSEACCT', 'INACT') OR actionts IS NULL "
    "OR c_id < 0 OR (raw_tier IS NOT NULL AND (c_tier IS NULL OR c_tier < 0 OR c_tier > 9)) OR "
    "(actiontype = 'NEW' AND (c_tax_id IS NULL OR c_l_name IS NULL OR c_f_name IS NULL OR c_adline1 IS NULL "
    "OR c_zipcode IS NULL OR c_city IS NULL OR c_state_prov IS NULL OR c_dob IS NULL OR ca_tax_st IS NULL "
    "OR ca_tax_st < 0 OR ca_b_id IS NULL OR ca_b_id < 0)))")


def _stage_sql() -> str:
    """Rows read, accepted and rejected per feed and batch, in DuckDB SQL."""
    flag = "(batchid >= 2 AND (cdc_flag IS NULL OR cdc_flag NOT IN ('I', 'U')))"
    trade = ("(t_id < 0 OR t_is_cash NOT IN (0, 1) OR t_qty < 0 OR t_bid_price < 0 OR t_ca_id < 0 OR "
             + " OR ".join(f"(t_st_id = 'CMPT' AND {c} < 0) OR (t_st_id <> 'CMPT' AND {c} IS NOT NULL)"
                           for c in ("t_trade_price", "t_chrg", "t_comm", "t_tax")) + ")")
    action = ACTION_BROKEN_SQL
    parts = []
    for feed in FEEDS:
        if feed == "trades":
            bad, src = f"coalesce({trade}, FALSE) OR coalesce({flag}, FALSE)", feed
        elif feed == "customer_actions":
            bad = f"coalesce({action}, FALSE)"
            src = f"(SELECT {flat_select_sql()}, nullif(customer.c_tier, '') AS raw_tier FROM customer_actions)"
        elif feed in CDC_FEEDS:
            bad, src = f"coalesce({flag}, FALSE)", feed
        else:
            bad, src = " OR ".join(f"{c} IS NULL" for c in REQUIRED[feed]), feed
        batch = "1" if feed in HISTORY_ONLY else "CAST(batchid AS INTEGER)"
        parts.append(f"""SELECT '{feed}' AS feed, {batch} AS batchid, CAST(count(*) AS BIGINT) AS rows_read,
                    CAST(count(*) FILTER (WHERE NOT ({bad})) AS BIGINT) AS rows_accepted,
                    CAST(count(*) FILTER (WHERE {bad}) AS BIGINT) AS rows_rejected
             FROM {src} GROUP BY 2""")
    return " UNION ALL ".join(parts)


# Staging counts per feed and batch, in DuckDB SQL over the twelve feeds.
STAGE_COUNTS_SQL = _stage_sql()
