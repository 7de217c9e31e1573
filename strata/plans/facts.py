"""Historical jobs for trades and the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from strata.functions import cleanse
from strata.functions.keys import date_key, time_key
from strata.operators.measures import pair_events, rolling_extremes, running_balance, trailing_period_sum
from strata.operators.temporal import point_in_time_join
from strata.operators.versions import latest_per_key
from strata.session import staged
from strata.sources import finwire

DIM_TRADE_COLUMNS = [
    "tradeid", "sk_brokerid", "sk_createdateid", "sk_createtimeid", "sk_closedateid", "sk_closetimeid",
    "status", "type", "cashflag", "sk_securityid", "sk_companyid", "quantity", "bidprice",
    "sk_customerid", "sk_accountid", "executedby", "tradeprice", "fee", "commission", "tax", "batchid",
]

# Status codes that end a trade, and market-order types created on submission.
CLOSING_STATUSES = ["CMPT", "CNCL"]
MARKET_ORDERS = ["TMB", "TMS"]
STATUS_RANK = {"PNDG": "0", "SBMT": "1", "CMPT": "2", "CNCL": "2"}


def trade_lifecycle(trades: DataFrame, history: DataFrame) -> DataFrame:
    """One row per trade with its creation and latest status events.

    Events and trade rows meet in one partial-then-final aggregate per trade,
    so the whole collapse costs a single shuffle on the trade id.  Only the
    status history dates a trade: the trade row's own time may be later.
    """
    row = F.struct(*[F.col(c) for c in trades.columns if c != "t_id"])
    row_type = trades.select(row.alias("r")).schema["r"].dataType
    event = F.struct(F.col("th_dts").alias("ts"), cleanse.decode(F.col("th_st_id"), STATUS_RANK).cast("int").alias("r"),
                     F.col("th_st_id").alias("st"))
    event_type = history.select(event.alias("e")).schema["e"].dataType
    both = (history.select(F.col("th_t_id").alias("t_id"), event.alias("_event"), F.lit(None).cast(row_type).alias("_row"))
            .unionByName(trades.select("t_id", F.lit(None).cast(event_type).alias("_event"), row.alias("_row"))))

    def first(status: str) -> F.Column:
        return F.min(F.when(F.col("_event.st") == status, F.col("_event.ts")))

    life = both.groupBy("t_id").agg(first("PNDG").alias("_pndg"), first("SBMT").alias("_sbmt"),
                                    F.max("_event").alias("_last"), F.max("_row").alias("_row"))
    return (life.filter(F.col("_row").isNotNull()).select("t_id", "_pndg", "_sbmt", "_last", "_row.*")
            .withColumns({
                "created": F.when(F.col("t_tt_id").isin(*MARKET_ORDERS), F.col("_sbmt")).otherwise(F.col("_pndg")),
                "last_status": F.col("_last.st"),
                "closed": F.when(F.col("_last.st").isin(*CLOSING_STATUSES), F.col("_last.ts")),
            }).drop("_pndg", "_sbmt", "_last"))


def trade_values(batch: int | F.Column) -> list[F.Column]:
    b = batch if isinstance(batch, F.Column) else F.lit(batch)
    return [
        cleanse.decode(F.col("t_tt_id"), cleanse.TRADE_TYPE_NAMES).alias("type"),
        (F.col("t_is_cash") == 1).alias("cashflag"),
        F.col("t_qty").alias("quantity"), F.col("t_bid_price").alias("bidprice"),
        F.col("t_exec_name").alias("executedby"), F.col("t_trade_price").alias("tradeprice"),
        F.col("t_chrg").alias("fee"), F.col("t_comm").alias("commission"), F.col("t_tax").alias("tax"),
        b.cast("int").alias("batchid"),
    ]


def resolve_trade_keys(df: DataFrame, dimsecurity: DataFrame, dimaccount: DataFrame, at: F.Column) -> DataFrame:
    """Security and account versions valid at ``at`` (left joins; NULL when unresolved)."""
    keyed = point_in_time_join(df, dimsecurity, "t_s_symb", "symbol", at,
                               {"sk_securityid": "sk_securityid", "sk_companyid": "sk_companyid"}, how="left")
    return point_in_time_join(keyed, dimaccount, "t_ca_id", "accountid", at,
                              {"sk_accountid": "sk_accountid", "sk_customerid": "sk_customerid",
                               "sk_brokerid": "sk_brokerid"}, how="left")


def dim_trade(trades: DataFrame, history: DataFrame, dimsecurity: DataFrame,
              dimaccount: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per batch-1 trade with keys resolved at creation; (rows, unresolved)."""
    life = trade_lifecycle(trades, history)
    # Both results come from these rows, which are thus computed once.
    keyed = staged(resolve_trade_keys(life, dimsecurity, dimaccount, F.to_date("created")), "keyed-trades")
    ok = F.col("sk_securityid").isNotNull() & F.col("sk_accountid").isNotNull()
    rows = keyed.filter(ok).select(
        F.col("t_id").alias("tradeid"), "sk_brokerid",
        date_key(F.col("created")).alias("sk_createdateid"), time_key(F.col("created")).alias("sk_createtimeid"),
        date_key(F.col("closed")).alias("sk_closedateid"), time_key(F.col("closed")).alias("sk_closetimeid"),
        cleanse.decode(F.col("last_status"), cleanse.TRADE_STATUS_NAMES).alias("status"),
        *trade_values(1), "sk_securityid", "sk_companyid", "sk_customerid", "sk_accountid",
        F.col("t_s_symb").alias("symbol"), F.col("t_ca_id").alias("accountid"))
    rejected = keyed.filter(~ok).select("t_id", "t_s_symb", "t_ca_id", "created")
    return rows, rejected


def trade_alerts(dimtrade: DataFrame, batch: int | F.Column) -> DataFrame:
    """Commission or fee larger than the traded value."""
    value = F.col("tradeprice") * F.col("quantity")
    return cleanse.alerts(dimtrade, "DimTrade", batch, [
        ("Invalid trade commission", F.col("commission") > value,
         F.concat(F.lit("T_ID = "), F.col("tradeid").cast("string"), F.lit(", T_COMM = "),
                  F.col("commission").cast("string"))),
        ("Invalid trade fee", F.col("fee") > value,
         F.concat(F.lit("T_ID = "), F.col("tradeid").cast("string"), F.lit(", T_CHRG = "),
                  F.col("fee").cast("string"))),
    ])


CASH_COLUMNS = ["sk_customerid", "sk_accountid", "sk_dateid", "cash", "batchid"]


def fact_cash_balances(cash: DataFrame, dimaccount: DataFrame, batch: int = 1) -> DataFrame:
    """End-of-day balance per account and active day, with that day's account version; repeated rows count once."""
    # Repeated rows share their account and day, so one shuffle finds them and adds up the days.
    rows = cash.withColumn("day", F.to_date("ct_dts")).repartition("ct_ca_id", "day").distinct()
    daily = running_balance(rows, ["ct_ca_id"], "day", "ct_amt", out="cash")
    keyed = point_in_time_join(daily, dimaccount, "ct_ca_id", "accountid", F.col("day"),
                               {"sk_accountid": "sk_accountid", "sk_customerid": "sk_customerid"})
    return keyed.select("sk_customerid", "sk_accountid", date_key(F.col("day")).alias("sk_dateid"),
                        F.col("cash").cast(DecimalType(15, 2)).alias("cash"), F.lit(batch).alias("batchid"),
                        F.col("ct_ca_id").alias("accountid"), "day")


HOLDING_COLUMNS = [
    "tradeid", "currenttradeid", "sk_customerid", "sk_accountid", "sk_securityid", "sk_companyid",
    "sk_dateid", "sk_timeid", "currentprice", "currentholding", "batchid",
]


def fact_holdings(holdings: DataFrame, trades: DataFrame, batch: int | F.Column) -> tuple[DataFrame, DataFrame]:
    """Holding changes with the keys, close time and price of their completed trade."""
    done = trades.filter(F.col("status") == "Completed").select(
        F.col("tradeid").alias("_tid"), "sk_customerid", "sk_accountid", "sk_securityid", "sk_companyid",
        F.col("sk_closedateid").alias("sk_dateid"), F.col("sk_closetimeid").alias("sk_timeid"),
        F.col("tradeprice").alias("currentprice"))
    joined = holdings.join(done, F.col("hh_t_id") == F.col("_tid"), "left")
    b = batch if isinstance(batch, F.Column) else F.lit(batch)
    rows = joined.filter(F.col("_tid").isNotNull()).select(
        F.col("hh_h_t_id").alias("tradeid"), F.col("hh_t_id").alias("currenttradeid"),
        "sk_customerid", "sk_accountid", "sk_securityid", "sk_companyid", "sk_dateid", "sk_timeid",
        "currentprice", F.col("hh_after_qty").alias("currentholding"), b.cast("int").alias("batchid"))
    rejected = joined.filter(F.col("_tid").isNull()).select("hh_h_t_id", "hh_t_id", "hh_after_qty")
    return rows, rejected


WATCH_COLUMNS = ["sk_customerid", "sk_securityid", "sk_dateid_dateplaced", "sk_dateid_dateremoved", "batchid"]


def watch_intervals(events: DataFrame) -> DataFrame:
    """Pair ACTV and CNCL events per customer and symbol (NULL actions ignored).

    Keeps ``w_c_id``, ``w_s_symb``, ``placed``, ``removed`` and the batches of
    the placing and removing events.
    """
    ev = events.filter(F.col("w_action").isNotNull()).select("w_c_id", "w_s_symb", "w_dts", "w_action", "batchid")
    pairs = pair_events(ev, ["w_c_id", "w_s_symb"], "w_dts", "w_action", bucket=F.year("w_dts"), ties=["batchid"])
    return pairs.select("w_c_id", "w_s_symb", "placed", "removed",
                        F.col("batchid").alias("placed_batch"),
                        F.col("_close_row")["batchid"].alias("removed_batch"))


def fact_watches(intervals: DataFrame, dimcustomer: DataFrame, dimsecurity: DataFrame) -> DataFrame:
    """Watch intervals keyed to the customer and security versions valid at placement."""
    at = F.to_date("placed")
    keyed = point_in_time_join(intervals, dimcustomer, "w_c_id", "customerid", at, {"sk_customerid": "sk_customerid"})
    keyed = point_in_time_join(keyed, dimsecurity, "w_s_symb", "symbol", at, {"sk_securityid": "sk_securityid"})
    return keyed.select(
        "sk_customerid", "sk_securityid", date_key(F.col("placed")).alias("sk_dateid_dateplaced"),
        date_key(F.col("removed")).alias("sk_dateid_dateremoved"),
        F.coalesce(F.col("removed_batch"), F.col("placed_batch")).cast("int").alias("batchid"),
        "w_c_id", "w_s_symb", "placed")


def quarterly_eps(financial: DataFrame) -> DataFrame:
    """Trailing four-quarter basic EPS per company and quarter with its validity dates.

    Input rows carry ``companyid``, ``fi_year``, ``fi_qtr``, ``fi_basic_eps``,
    ``fi_qtr_start_date`` and ``pts``; repeated quarters keep the latest posting (ties by value).
    """
    q = latest_per_key(financial, ["companyid", "fi_year", "fi_qtr"],
                       [F.col("pts").desc(), F.col("fi_basic_eps").desc(), F.col("fi_qtr_start_date").desc()])
    return trailing_period_sum(q, ["companyid"], ["fi_year", "fi_qtr"], "fi_basic_eps", "fi_qtr_start_date",
                               out="eps_sum").select(
        "companyid", F.col("fi_year").alias("year"), F.col("fi_qtr").alias("quarter"),
        F.col("eps_sum").cast(DecimalType(12, 2)).alias("eps_sum"), "valid_from", "valid_to")


MARKET_COLUMNS = [
    "sk_securityid", "sk_companyid", "sk_dateid", "peratio", "yield", "fiftytwoweekhigh",
    "sk_fiftytwoweekhighdate", "fiftytwoweeklow", "sk_fiftytwoweeklowdate", "closeprice", "dayhigh",
    "daylow", "volume", "batchid",
]


def market_rows(bars: DataFrame, dimsecurity: DataFrame, dimcompany: DataFrame, eps: DataFrame) -> DataFrame:
    """Market history for bars that already carry 52-week extremes (``high52`` ...).

    Adds the security version valid that day, P/E from the trailing EPS sum
    holding that day and the dividend yield; keeps ``dm_s_symb``/``dm_date``.
    """
    companies = dimcompany.select(F.col("sk_companyid").alias("_sk"), F.col("companyid").alias("_cid"))
    issued = dimsecurity.join(companies, F.col("sk_companyid") == F.col("_sk"), "left")
    keyed = point_in_time_join(bars, issued, "dm_s_symb", "symbol", F.col("dm_date"),
                               {"sk_securityid": "sk_securityid", "sk_companyid": "sk_companyid",
                                "dividend": "dividend", "_cid": "_cid"})
    # A company has at most four of these sums a year, so they needn't be counted.
    with_eps = point_in_time_join(keyed, eps.withColumnsRenamed({"valid_from": "effectivedate", "valid_to": "enddate"}),
                                  "_cid", "companyid", F.col("dm_date"), {"eps_sum": "eps_sum"}, how="left", sweep=False)
    pe = F.when(F.col("eps_sum") != 0, F.round(F.try_divide(F.col("dm_close"), F.col("eps_sum")), 2))
    yld = F.when(F.col("dm_close") != 0, F.round(F.try_divide(F.col("dividend"), F.col("dm_close")) * 100, 2))
    return with_eps.select(
        "sk_securityid", "sk_companyid", date_key(F.col("dm_date")).alias("sk_dateid"),
        pe.try_cast(DecimalType(10, 2)).alias("peratio"), yld.try_cast(DecimalType(5, 2)).alias("yield"),
        F.col("high52").alias("fiftytwoweekhigh"), date_key(F.col("high52_date")).alias("sk_fiftytwoweekhighdate"),
        F.col("low52").alias("fiftytwoweeklow"), date_key(F.col("low52_date")).alias("sk_fiftytwoweeklowdate"),
        F.col("dm_close").alias("closeprice"), F.col("dm_high").alias("dayhigh"),
        F.col("dm_low").alias("daylow"), F.col("dm_vol").alias("volume"), F.col("batchid").cast("int"),
        "dm_s_symb", "dm_date")


def distinct_bars(bars: DataFrame) -> DataFrame:
    """Bars with repeated rows once."""
    return bars.select("dm_date", "dm_s_symb", "dm_close", "dm_high", "dm_low", "dm_vol", "batchid").distinct()


def fact_market_history(bars: DataFrame, dimsecurity: DataFrame, dimcompany: DataFrame, eps: DataFrame) -> DataFrame:
    """Daily bars with 52-week extremes, P/E and yield (bars must be distinct)."""
    extremes = rolling_extremes(bars, ["dm_s_symb"], "dm_date", "dm_high", "dm_low")
    return market_rows(extremes, dimsecurity, dimcompany, eps)


def earnings_alerts(market: DataFrame, batch: int | F.Column) -> DataFrame:
    """An alert per market-history row without a usable P/E."""
    return cleanse.alerts(market, "FactMarketHistory", batch, [
        ("No earnings for company", F.col("peratio").isNull() | (F.col("peratio") == 0),
         F.concat(F.lit("DM_S_SYMB = "), F.col("dm_s_symb")))])


# Trailing four-quarter EPS per resolved company and quarter, in DuckDB SQL over ``finwire``.
TRAILING_EPS_SQL = "WITH " + finwire.ISSUER_ALIASES_SQL + """,
fin AS (SELECT CAST(try_strptime(substr(line, 1, 15), '%Y%m%d-%H%M%S') AS TIMESTAMP) AS pts,
               TRY_CAST(nullif(trim(substr(line, 19, 4)), '') AS INTEGER) AS year,
               TRY_CAST(nullif(trim(substr(line, 23, 1)), '') AS INTEGER) AS quarter,
               CAST(try_strptime(nullif(trim(substr(line, 24, 8)), ''), '%Y%m%d') AS DATE) AS qstart,
               TRY_CAST(nullif(trim(substr(line, 74, 12)), '') AS DECIMAL(10, 2)) AS eps,
               nullif(trim(substr(line, 187, 60)), '') AS ref
        FROM finwire WHERE substr(line, 16, 3) = 'FIN'),
resolved AS (
  SELECT fin.*, CASE WHEN regexp_full_match(ref, '[0-9]+')
                     THEN (SELECT cik FROM ciks WHERE ciks.cik = TRY_CAST(fin.ref AS BIGINT))
                     ELSE (SELECT CASE WHEN n = 1 THEN cik END FROM names WHERE names.name = fin.ref) END AS companyid
  FROM fin),
quarters AS (SELECT * FROM resolved WHERE companyid IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY companyid, year, quarter
                                        ORDER BY pts DESC, eps DESC NULLS LAST, qstart DESC NULLS LAST) = 1)
SELECT companyid, year, quarter,
       CAST(sum(eps) OVER (PARTITION BY companyid ORDER BY year, quarter ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
            AS DECIMAL(12, 2)) AS eps_sum,
       qstart AS valid_from,
       coalesce(lead(qstart) OVER (PARTITION BY companyid ORDER BY year, quarter), DATE '9999-12-31') AS valid_to
FROM quarters
"""

# Every SEC and FIN line's issuer resolution, in DuckDB SQL over ``finwire``.
ISSUER_REFERENCES_SQL = "WITH " + finwire.ISSUER_ALIASES_SQL + """,
refs AS (SELECT filename, lineno, substr(line, 16, 3) AS rectype,
                CAST(try_strptime(substr(line, 1, 15), '%Y%m%d-%H%M%S') AS TIMESTAMP) AS pts,
                nullif(trim(CASE WHEN substr(line, 16, 3) = 'SEC' THEN substr(line, 161, 60)
                                 ELSE substr(line, 187, 60) END), '') AS ref
         FROM finwire WHERE substr(line, 16, 3) IN ('SEC', 'FIN')),
matched AS (
  SELECT refs.*, CASE WHEN regexp_full_match(ref, '[0-9]+')
                      THEN (SELECT count(*) FROM ciks WHERE ciks.cik = TRY_CAST(refs.ref AS BIGINT))
                      ELSE (SELECT n FROM names WHERE names.name = refs.ref) END AS hits,
                 CASE WHEN regexp_full_match(ref, '[0-9]+')
                      THEN (SELECT cik FROM ciks WHERE ciks.cik = TRY_CAST(refs.ref AS BIGINT))
                      ELSE (SELECT cik FROM names WHERE names.name = refs.ref) END AS candidate
  FROM refs)
SELECT filename, lineno, rectype, ref, CASE WHEN hits = 1 THEN candidate END AS companyid,
       CASE WHEN coalesce(hits, 0) = 0 THEN 'unresolved' WHEN hits = 1 THEN 'resolved' ELSE 'ambiguous' END AS status,
       CASE WHEN hits = 1 THEN pts < (SELECT first_pts FROM ciks WHERE ciks.cik = candidate) END AS posted_before_company
FROM matched
"""


# End-of-day balances of batch 1 keyed through ``dimaccount``, in DuckDB SQL over the feeds and that view.
CASH_BALANCES_SQL = """
WITH c AS (SELECT DISTINCT * FROM cash_transactions WHERE batchid = 1),
d AS (SELECT ct_ca_id, CAST(ct_dts AS DATE) AS day, sum(ct_amt) AS amt FROM c GROUP BY ALL),
r AS (SELECT ct_ca_id, day, sum(amt) OVER (PARTITION BY ct_ca_id ORDER BY day) AS cash FROM d)
SELECT a.sk_customerid, a.sk_accountid, CAST(strftime(r.day, '%Y%m%d') AS INTEGER) AS sk_dateid,
       CAST(r.cash AS DECIMAL(15, 2)) AS cash, 1 AS batchid
FROM r JOIN dimaccount a ON a.accountid = r.ct_ca_id AND a.effectivedate <= r.day AND r.day < a.enddate
"""

# Batch-1 watches keyed at placement, in DuckDB SQL over ``watch_history``, ``dimcustomer`` and ``dimsecurity``.
WATCHES_SQL = """
WITH ev AS (SELECT DISTINCT w_c_id, w_s_symb, w_dts, w_action FROM watch_history
            WHERE batchid = 1 AND w_action IS NOT NULL),
p AS (SELECT *, lead(w_action) OVER w AS next_action, lead(w_dts) OVER w AS next_dts FROM ev
      WINDOW w AS (PARTITION BY w_c_id, w_s_symb ORDER BY w_dts, w_action))
SELECT c.sk_customerid, s.sk_securityid, CAST(strftime(p.w_dts, '%Y%m%d') AS INTEGER) AS sk_dateid_dateplaced,
       CASE WHEN p.next_action = 'CNCL' THEN CAST(strftime(p.next_dts, '%Y%m%d') AS INTEGER) END AS sk_dateid_dateremoved,
       1 AS batchid
FROM p
JOIN dimcustomer c ON c.customerid = p.w_c_id AND c.effectivedate <= CAST(p.w_dts AS DATE)
                  AND CAST(p.w_dts AS DATE) < c.enddate
JOIN dimsecurity s ON s.symbol = p.w_s_symb AND s.effectivedate <= CAST(p.w_dts AS DATE)
                  AND CAST(p.w_dts AS DATE) < s.enddate
WHERE p.w_action = 'ACTV'
"""

# Batch-1 trades collapsed with their history and keyed at creation, in DuckDB SQL over the feeds,
# ``dimsecurity`` and ``dimaccount``.
TRADES_SQL = """
WITH t AS (SELECT DISTINCT * FROM trades WHERE batchid = 1 AND NOT coalesce(
             t_id < 0 OR t_is_cash NOT IN (0, 1) OR t_qty < 0 OR t_bid_price < 0 OR t_ca_id < 0
             OR (t_st_id = 'CMPT' AND (t_trade_price < 0 OR t_chrg < 0 OR t_comm < 0 OR t_tax < 0))
             OR (t_st_id <> 'CMPT' AND (t_trade_price IS NOT NULL OR t_chrg IS NOT NULL OR t_comm IS NOT NULL
                                         OR t_tax IS NOT NULL)), FALSE)),
ev AS (SELECT th_t_id AS t_id, th_dts AS ts, th_st_id AS st FROM trade_history),
agg AS (SELECT t_id, min(ts) FILTER (WHERE st = 'PNDG') AS pndg, min(ts) FILTER (WHERE st = 'SBMT') AS sbmt,
               max({'ts': ts, 'r': CASE st WHEN 'PNDG' THEN 0 WHEN 'SBMT' THEN 1 ELSE 2 END, 'st': st}) AS last
        FROM ev GROUP BY t_id),
life AS (SELECT t.*, CASE WHEN t.t_tt_id IN ('TMB', 'TMS') THEN a.sbmt ELSE a.pndg END AS created,
                a.last.st AS last_st, CASE WHEN a.last.st IN ('CMPT', 'CNCL') THEN a.last.ts END AS closed
         FROM t JOIN agg a USING (t_id))
SELECT l.t_id AS tradeid, ac.sk_brokerid,
       CAST(strftime(l.created, '%Y%m%d') AS INTEGER) AS sk_createdateid,
       CAST(strftime(l.created, '%H%M%S') AS INTEGER) AS sk_createtimeid,
       CAST(strftime(l.closed, '%Y%m%d') AS INTEGER) AS sk_closedateid,
       CAST(strftime(l.closed, '%H%M%S') AS INTEGER) AS sk_closetimeid,
       CASE l.last_st WHEN 'CMPT' THEN 'Completed' WHEN 'CNCL' THEN 'Canceled' WHEN 'PNDG' THEN 'Pending'
                      WHEN 'SBMT' THEN 'Submitted' END AS status,
       CASE l.t_tt_id WHEN 'TMB' THEN 'Market Buy' WHEN 'TMS' THEN 'Market Sell' WHEN 'TLB' THEN 'Limit Buy'
                      WHEN 'TLS' THEN 'Limit Sell' WHEN 'TSL' THEN 'Stop Loss' END AS type,
       l.t_is_cash = 1 AS cashflag, s.sk_securityid, s.sk_companyid, l.t_qty AS quantity, l.t_bid_price AS bidprice,
       ac.sk_customerid, ac.sk_accountid, l.t_exec_name AS executedby, l.t_trade_price AS tradeprice,
       l.t_chrg AS fee, l.t_comm AS commission, l.t_tax AS tax, 1 AS batchid
FROM life l
JOIN dimsecurity s ON s.symbol = l.t_s_symb AND s.effectivedate <= CAST(l.created AS DATE)
                  AND CAST(l.created AS DATE) < s.enddate
JOIN dimaccount ac ON ac.accountid = l.t_ca_id AND ac.effectivedate <= CAST(l.created AS DATE)
                  AND CAST(l.created AS DATE) < ac.enddate
"""
