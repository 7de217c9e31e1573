"""What accounts are worth over time, and what customers gained by selling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.keys import key_to_date

MONEY = "decimal(20,2)"


def _month_ends(first: Column, last: Column) -> Column:
    """The month ends from ``first`` to ``last``, both month ends; none if ``first`` is later."""
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))
    return F.when(first <= last, F.transform(months, F.last_day))


def month_end_values(cash: DataFrame, holdings: DataFrame, trades: DataFrame, completed: DataFrame, bars: DataFrame,
                     first: dt.date, last: dt.date) -> DataFrame:
    """Cash, priced shares and their sum per account and month end.

    ``holdings`` are holding changes, dated by the close of their trade in
    ``completed`` (tradeid, sk_closedateid, sk_closetimeid); a holding belongs
    to the account and symbol of its opening trade's latest row in ``trades``.
    Each state of a holding is spread over the month ends it lasts, so no
    account's history is gathered in one place.  Accounts start with their
    first cash row or holding change and keep their rows when emptied.
    """
    stop = F.lit(last)
    owner = trades.groupBy(F.col("t_id").alias("hh_h_t_id")).agg(
        F.max_by(F.struct(F.col("t_ca_id").alias("account_id"), F.col("t_s_symb").alias("symbol")),
                 F.struct("batchid", "cdc_dsn", "t_dts")).alias("own")).select("hh_h_t_id", "own.*")
    closes = completed.select(F.col("tradeid").alias("hh_t_id"), key_to_date(F.col("sk_closedateid")).alias("day"),
                              F.col("sk_closetimeid").alias("time"))
    changes = (holdings.select("hh_h_t_id", "hh_t_id", "hh_after_qty").distinct().join(closes, "hh_t_id")
               .groupBy("hh_h_t_id", "day").agg(F.max_by("hh_after_qty", F.struct("time", "hh_t_id")).alias("shares"))
               .join(owner, "hh_h_t_id"))
    until = F.coalesce(F.lead("day").over(Window.partitionBy("hh_h_t_id").orderBy("day")), F.date_add(stop, 1))
    held = (changes.withColumn("until", until).filter(F.col("shares") > 0)
            .select("account_id", "symbol", "shares", F.explode(
                F.filter(_month_ends(F.last_day("day"), stop), lambda m: m < F.col("until"))).alias("month_end")))

    closing = bars.groupBy(F.col("dm_s_symb").alias("symbol"), F.last_day("dm_date").alias("month_end")).agg(
        F.max_by("dm_close", "dm_date").alias("price"))
    following = F.lead("month_end").over(Window.partitionBy("symbol").orderBy("month_end"))
    prices = (closing.withColumn("until", F.coalesce(following, F.date_add(stop, 1)))
              .select("symbol", "price", F.explode(F.filter(_month_ends(F.col("month_end"), stop),
                                                            lambda m: m < F.col("until"))).alias("month_end")))
    worth = held.join(prices, ["symbol", "month_end"], "left").groupBy("account_id", "month_end").agg(
        F.sum(F.col("shares") * F.col("price")).alias("shares_value"),
        F.count_if(F.col("price").isNull()).alias("unpriced_holdings"))

    month = F.last_day(F.to_date("ct_dts"))
    moves = (cash.distinct().groupBy(F.col("ct_ca_id").alias("account_id"), month.alias("month_end"))
             .agg(F.sum("ct_amt").alias("amount")))
    starts = (moves.select("account_id", "month_end")
              .unionByName(changes.select("account_id", F.last_day("day").alias("month_end")))
              .groupBy("account_id").agg(F.greatest(F.min("month_end"), F.last_day(F.lit(first))).alias("start")))
    grid = starts.select("account_id", F.explode(_month_ends(F.col("start"), stop)).alias("month_end"), "start")
    # Cash from before the first reported month counts there.
    moves = (moves.withColumn("month_end", F.greatest("month_end", F.last_day(F.lit(first))))
             .groupBy("account_id", "month_end").agg(F.sum("amount").alias("amount")))
    running = Window.partitionBy("account_id").orderBy("month_end")
    values = (grid.join(moves, ["account_id", "month_end"], "left")
              .withColumn("cash", F.sum(F.coalesce("amount", F.lit(0))).over(running).cast(MONEY))
              .join(worth, ["account_id", "month_end"], "left")
              .withColumn("shares_value", F.coalesce("shares_value", F.lit(0)).cast(MONEY)))
    return values.select("account_id", "month_end", "cash", "shares_value",
                         F.coalesce("unpriced_holdings", F.lit(0)).cast("bigint").alias("unpriced_holdings"),
                         (F.col("cash") + F.col("shares_value")).cast(MONEY).alias("total_value"))


#: Whether a trade type adds shares to a holding or takes them away.
DIRECTIONS = {"TMB": 1, "TLB": 1, "TMS": -1, "TLS": -1, "TSL": -1}

HOLDING_BREAKS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY t_id ORDER BY batchid DESC NULLS LAST, cdc_dsn DESC NULLS LAST,
                                 t_dts DESC NULLS LAST, t_ca_id DESC NULLS LAST) AS n FROM trades) WHERE n = 1),
changes AS (SELECT DISTINCT hh_t_id, hh_h_t_id, hh_before_qty, hh_after_qty FROM holding_history),
tested AS (
  SELECT c.*, t.t_id IS NULL OR t.t_st_id IS DISTINCT FROM 'CMPT' AS bad_trade,
    t.t_id IS NOT NULL AND (h.t_id IS NULL OR h.t_ca_id IS DISTINCT FROM t.t_ca_id
                            OR h.t_s_symb IS DISTINCT FROM t.t_s_symb) AS bad_holding,
    t.t_id IS NOT NULL AND coalesce(c.hh_after_qty - c.hh_before_qty <> CASE
      WHEN t.t_tt_id IN ('TMB', 'TLB') THEN t.t_qty WHEN t.t_tt_id IN ('TMS', 'TLS', 'TSL') THEN -t.t_qty END, true)
      AS bad_quantity,
    CASE WHEN c.hh_t_id = c.hh_h_t_id THEN c.hh_before_qty <> 0
      ELSE NOT EXISTS (SELECT 1 FROM changes o WHERE o.hh_h_t_id = c.hh_h_t_id AND o.hh_t_id <> c.hh_t_id
                       AND o.hh_after_qty = c.hh_before_qty) END AS bad_start
  FROM changes c LEFT JOIN latest t ON t.t_id = c.hh_t_id LEFT JOIN latest h ON h.t_id = c.hh_h_t_id)
SELECT hh_t_id AS trade_id, hh_h_t_id AS holding_id, hh_before_qty AS before_qty, hh_after_qty AS after_qty,
  list_filter([CASE WHEN bad_trade THEN 'trade' END, CASE WHEN bad_holding THEN 'holding' END,
               CASE WHEN bad_quantity THEN 'quantity' END, CASE WHEN bad_start THEN 'start' END],
              lambda x: x IS NOT NULL) AS broken
FROM tested WHERE bad_trade OR bad_holding OR bad_quantity OR bad_start
"""


def holding_breaks(holdings: DataFrame, trades: DataFrame) -> DataFrame:
    """Holding changes that their trades don't explain, with what is wrong.

    ``trade``: the changing trade is unknown or not completed.  ``holding``: the
    opening trade is unknown or of another account or symbol.  ``quantity``: the
    change differs from the traded quantity.  ``start``: the quantity before is
    none that another change of the holding left, or not 0 for the opening one.
    Of each trade, the latest row counts.
    """
    changes = holdings.select("hh_t_id", "hh_h_t_id", "hh_before_qty", "hh_after_qty").distinct()
    latest = trades.groupBy("t_id").agg(F.max_by(F.struct("t_st_id", "t_tt_id", "t_qty", "t_ca_id", "t_s_symb"),
                                                 F.struct("batchid", "cdc_dsn", "t_dts", "t_ca_id")).alias("row"))
    changing = latest.select(F.col("t_id").alias("hh_t_id"), F.col("row").alias("trade"))
    opening = latest.select(F.col("t_id").alias("hh_h_t_id"), F.col("row").alias("opened"))
    left = (changes.groupBy("hh_h_t_id", F.col("hh_after_qty").alias("hh_before_qty")).agg(F.count(F.lit(1)).alias("left_by")))
    rows = (changes.join(changing, "hh_t_id", "left").join(opening, "hh_h_t_id", "left")
            .join(left, ["hh_h_t_id", "hh_before_qty"], "left"))
    known, change = F.col("trade").isNotNull(), F.col("hh_after_qty") - F.col("hh_before_qty")
    direction = F.element_at(F.create_map(*[F.lit(x) for pair in DIRECTIONS.items() for x in pair]), F.col("trade.t_tt_id"))
    same = [F.col(f"opened.{c}").eqNullSafe(F.col(f"trade.{c}")) for c in ("t_ca_id", "t_s_symb")]
    # A change that leaves what it found isn't its own start.
    others = F.coalesce("left_by", F.lit(0)) - (change == 0).cast("int")
    tests = {"trade": ~F.col("trade.t_st_id").eqNullSafe("CMPT"),
             "holding": known & (F.col("opened").isNull() | ~(same[0] & same[1])),
             "quantity": known & F.coalesce(change != direction * F.col("trade.t_qty"), F.lit(True)),
             "start": F.when(F.col("hh_t_id") == F.col("hh_h_t_id"), F.col("hh_before_qty") != 0).otherwise(others == 0)}
    broken = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in tests.items()]))
    return rows.select(F.col("hh_t_id").alias("trade_id"), F.col("hh_h_t_id").alias("holding_id"),
                       F.col("hh_before_qty").alias("before_qty"), F.col("hh_after_qty").alias("after_qty"),
                       broken.alias("broken")).filter(F.size("broken") > 0)


def realized_gains(holdings: DataFrame, customers: DataFrame, rates: DataFrame) -> DataFrame:
    """Gains and tax per customer and year, selling the earliest bought shares first.

    Within a holding, every purchase and sale covers a range on a running
    count of bought and of sold shares; where two ranges overlap, the sale took
    those shares.  Shares sold beyond what was held took none.
    """
    order = Window.partitionBy("tradeid").orderBy("sk_dateid", "sk_timeid", "currenttradeid")
    change = F.col("currentholding") - F.coalesce(F.lag("currentholding").over(order), F.lit(0))
    short = F.greatest(F.max(-F.col("currentholding")).over(order), F.lit(0))
    moves = (holdings.withColumns({"change": change, "short": short})
             .withColumn("bought", F.sum(F.greatest("change", F.lit(0))).over(order))
             .withColumn("taken", F.sum(F.greatest(-F.col("change"), F.lit(0))).over(order) - F.col("short"))
             .withColumn("taken_before", F.coalesce(F.lag("taken").over(order), F.lit(0))))
    buys = moves.filter(F.col("change") > 0).select(
        F.col("tradeid").alias("holding"), F.col("currentprice").alias("cost"), "bought",
        (F.col("bought") - F.col("change")).alias("bought_before"))
    sales = moves.filter(F.col("change") < 0).select(
        "tradeid", "currenttradeid", "sk_customerid", (F.col("sk_dateid") / 10000).cast("int").alias("year"),
        F.col("currentprice").alias("price"), (-F.col("change")).alias("sold"), "taken", "taken_before")
    overlap = ((F.col("tradeid") == F.col("holding")) & (F.col("taken_before") < F.col("bought"))
               & (F.col("bought_before") < F.col("taken")))
    part = F.least("taken", "bought") - F.greatest("taken_before", "bought_before")
    matched = F.when(F.col("price").isNotNull() & F.col("cost").isNotNull(), part)
    per_sale = (sales.join(buys, overlap, "left")
                .groupBy("tradeid", "currenttradeid", "sk_customerid", "year", "sold", "taken")
                .agg(F.coalesce(F.sum(matched), F.lit(0)).alias("shares"),
                     F.coalesce(F.sum(matched * F.col("price")), F.lit(0)).alias("proceeds"),
                     F.coalesce(F.sum(matched * F.col("cost")), F.lit(0)).alias("cost")))
    owners = customers.select("sk_customerid", "customerid")
    yearly = per_sale.join(owners, "sk_customerid").groupBy("customerid", "year").agg(
        F.sum("shares").cast("bigint").alias("shares"),
        F.sum(F.col("sold") - F.col("shares")).cast("bigint").alias("unmatched_shares"),
        F.sum("proceeds").cast(MONEY).alias("proceeds"), F.sum("cost").cast(MONEY).alias("cost"))

    def rate(column: str, name: str) -> DataFrame:
        return rates.select(F.col("tx_id").alias(column), F.col("tx_rate").alias(name))

    taxed = (customers.filter("iscurrent").select("customerid", "nationaltaxid", "localtaxid")
             .join(rate("nationaltaxid", "national"), "nationaltaxid", "left")
             .join(rate("localtaxid", "local"), "localtaxid", "left")
             .select("customerid", (F.col("national") + F.col("local")).cast("decimal(7,5)").alias("tax_rate")))
    gain = (F.col("proceeds") - F.col("cost")).cast(MONEY)
    return (yearly.join(taxed, "customerid", "left").withColumn("gain", gain)
            .select("customerid", F.col("year").cast("int").alias("year"), "shares", "unmatched_shares", "proceeds", "cost",
                    "gain", "tax_rate", F.when(F.col("tax_rate").isNotNull(), F.greatest(
                        F.round(F.col("gain") * F.col("tax_rate"), 2), F.lit(0))).cast(MONEY).alias("tax")))
