"""Historical jobs: static calendar tables and the versioned dimensions.

Each function takes DataFrames and returns DataFrames; the pipeline decides
what is written where.  Rejected rows are returned beside the accepted ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import cleanse
from strata.functions.keys import date_key, open_end, tie_key, tie_key_sql
from strata.operators.keys import assign_surrogate_keys
from strata.operators.matching import PERSON_FIELDS, match_entities
from strata.operators.temporal import (alias_table, intersect_versions, point_in_time_join,
                                       resolve_alternate_key)
from strata.operators.versions import build_scd2, fill_forward, last_state_per_day
from strata.sources import finwire
from strata.sources.actions import FLAT_COLUMNS, flat_select_sql
from strata.sources.contracts import ACTION_BROKEN_SQL

# The calendar's range and the start of every broker's single version.
CALENDAR_FIRST = dt.date(1950, 1, 1)
CALENDAR_LAST = dt.date(2024, 12, 31)

# Job code of brokers in the staff list.
BROKER_JOB_CODE = 314


def dim_date(spark: SparkSession, first: dt.date = CALENDAR_FIRST, last: dt.date = CALENDAR_LAST) -> DataFrame:
    """One row per calendar day with integer keys and calendar attributes."""
    days = (last - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    return (spark.range(days).select(d.alias("datevalue"))
            .select(date_key(F.col("datevalue")).alias("sk_dateid"), "datevalue",
                    F.date_format("datevalue", "MMMM d, yyyy").alias("datedesc"),
                    F.year("datevalue").alias("calendaryearid"),
                    (F.year("datevalue") * 10 + F.quarter("datevalue")).alias("calendarqtrid"),
                    (F.year("datevalue") * 100 + F.month("datevalue")).alias("calendarmonthid"),
                    ((F.dayofweek("datevalue") + 5) % 7 + 1).alias("dayofweeknum"),
                    F.date_format("datevalue", "EEEE").alias("dayofweekdesc"),
                    F.weekofyear("datevalue").alias("calendarweekid")))


# Market hours (09:30 to 15:59:59) and office hours (08:00 to 17:59:59) of the time dimension.
MARKET_HOURS = (93000, 155959)
OFFICE_HOURS = (80000, 175959)


def dim_time(spark: SparkSession) -> DataFrame:
    """One row per second of the day with the integer key hhmmss."""
    s = F.col("id").cast("int")
    h, m, sec = (s / 3600).cast("int"), ((s % 3600) / 60).cast("int"), (s % 60).cast("int")
    key = (h * 10000 + m * 100 + sec).cast("int")
    return (spark.range(86400).select(
        key.alias("sk_timeid"),
        F.format_string("%02d:%02d:%02d", h, m, sec).alias("timevalue"),
        h.alias("hourid"), m.alias("minuteid"), sec.alias("secondid"),
        key.between(*MARKET_HOURS).alias("markethoursflag"),
        key.between(*OFFICE_HOURS).alias("officehoursflag")))


def dim_broker(hr: DataFrame, first_day: dt.date = CALENDAR_FIRST) -> DataFrame:
    """Employees with the broker job code, one open version each."""
    brokers = (hr.dropDuplicates(["employeeid"]).filter(F.col("employeejobcode") == BROKER_JOB_CODE)
               .select(F.col("employeeid").alias("brokerid"), "managerid",
                       F.col("employeefirstname").alias("firstname"),
                       F.col("employeelastname").alias("lastname"),
                       F.col("employeemi").alias("middleinitial"),
                       F.col("employeebranch").alias("branch"),
                       F.col("employeeoffice").alias("office"),
                       F.col("employeephone").alias("phone"),
                       F.lit(True).alias("iscurrent"), F.lit(1).alias("batchid"),
                       F.lit(first_day).alias("effectivedate"), open_end().alias("enddate")))
    keyed = assign_surrogate_keys(brokers, ["brokerid"], "sk_brokerid")
    return keyed.select("sk_brokerid", *brokers.columns)


DIM_COMPANY_COLUMNS = [
    "sk_companyid", "companyid", "status", "name", "industryid", "sprating", "islowgrade", "ceo",
    "addressline1", "addressline2", "postalcode", "city", "stateprov", "country", "description",
    "foundingdate", "iscurrent", "batchid", "effectivedate", "enddate",
]


def dim_company(cmp: DataFrame) -> DataFrame:
    """Company versions by cik in posting order, the last of each day kept."""
    rows = cmp.filter(F.col("cik").isNotNull() & F.col("pts").isNotNull())
    daily = last_state_per_day(rows, ["cik"], "pts", ["pts", "filename", "lineno"])
    versions = build_scd2(daily, ["cik"]).select(
        F.col("cik").alias("companyid"),
        cleanse.decode(F.col("status"), cleanse.STATUS_NAMES).alias("status"),
        F.col("companyname").alias("name"), "industryid",
        cleanse.rating(F.col("sprating")).alias("sprating"),
        cleanse.low_grade(F.col("sprating")).alias("islowgrade"),
        F.col("ceoname").alias("ceo"), "addressline1", "addressline2", "postalcode", "city",
        F.col("stateprovince").alias("stateprov"), "country", "description", "foundingdate",
        "iscurrent", F.lit(1).alias("batchid"), "effectivedate", "enddate")
    return assign_surrogate_keys(versions, ["companyid", "effectivedate"], "sk_companyid").select(*DIM_COMPANY_COLUMNS)


def company_alerts(cmp: DataFrame, batch: int = 1) -> DataFrame:
    """An alert per distinct company record whose rating is not a valid code."""
    rows = cmp.dropDuplicates([c for c in cmp.columns if c not in ("filename", "lineno")])
    return cleanse.alerts(rows, "DimCompany", batch, [
        ("Invalid SPRating", F.col("sprating").isNotNull() & ~F.col("sprating").isin(*cleanse.VALID_RATINGS),
         F.concat(F.lit("CO_ID = "), F.col("cik_text"), F.lit(", CO_SP_RATE = "), F.col("sprating")))])


def issuer_aliases(cmp: DataFrame) -> DataFrame:
    """Company numbers and exact names of every CMP record, for issuer references."""
    return alias_table(cmp.filter(F.col("cik").isNotNull()), "cik", "companyname")


DIM_SECURITY_COLUMNS = [
    "sk_securityid", "symbol", "issue", "status", "name", "exchangeid", "sk_companyid",
    "sharesoutstanding", "firsttrade", "firsttradeonexchange", "dividend", "iscurrent", "batchid",
    "effectivedate", "enddate",
]


def dim_security(sec: DataFrame, dimcompany: DataFrame, aliases: DataFrame) -> DataFrame:
    """Security versions by symbol, split at the issuing company's version boundaries."""
    rows = sec.filter(F.col("symbol").isNotNull() & F.col("pts").isNotNull())
    daily = last_state_per_day(rows, ["symbol"], "pts", ["pts", "filename", "lineno"])
    versions = build_scd2(daily, ["symbol"])
    resolved = resolve_alternate_key(versions, "conameorcik", aliases).filter(F.col("companyid").isNotNull())
    split = intersect_versions(resolved, dimcompany, "companyid", "companyid", {"sk_companyid": "sk_companyid"})
    out = split.select(
        "symbol", F.col("issuetype").alias("issue"),
        cleanse.decode(F.col("status"), cleanse.STATUS_NAMES).alias("status"), "name",
        F.col("exid").alias("exchangeid"), "sk_companyid", F.col("shout").alias("sharesoutstanding"),
        F.col("firsttradedate").alias("firsttrade"), F.col("firsttradeexchg").alias("firsttradeonexchange"),
        "dividend", (F.col("enddate") == open_end()).alias("iscurrent"), F.lit(1).alias("batchid"),
        "effectivedate", "enddate")
    return assign_surrogate_keys(out, ["symbol", "effectivedate"], "sk_securityid").select(*DIM_SECURITY_COLUMNS)


FINANCIAL_COLUMNS = [
    "sk_companyid", "fi_year", "fi_qtr", "fi_qtr_start_date", "fi_revenue", "fi_net_earn",
    "fi_basic_eps", "fi_dilut_eps", "fi_margin", "fi_inventory", "fi_assets", "fi_liability",
    "fi_out_basic", "fi_out_dilut",
]


def financial(fin: DataFrame, dimcompany: DataFrame, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Quarterly financials attached to the company version valid at posting.

    Returns (rows, rejected); rows keep ``companyid`` and ``pts`` as helpers.
    """
    resolved = resolve_alternate_key(fin, "conameorcik", aliases)
    found = point_in_time_join(resolved, dimcompany, "companyid", "companyid", F.to_date("pts"),
                               {"sk_companyid": "sk_companyid"}, how="left")
    ok = found.filter(F.col("sk_companyid").isNotNull()).select(
        "sk_companyid", F.col("year").alias("fi_year"), F.col("quarter").alias("fi_qtr"),
        F.col("qtrstartdate").alias("fi_qtr_start_date"), F.col("revenue").alias("fi_revenue"),
        F.col("earnings").alias("fi_net_earn"), F.col("eps").alias("fi_basic_eps"),
        F.col("dilutedeps").alias("fi_dilut_eps"), F.col("margin").alias("fi_margin"),
        F.col("inventory").alias("fi_inventory"), F.col("assets").alias("fi_assets"),
        F.col("liability").alias("fi_liability"), F.col("shout").alias("fi_out_basic"),
        F.col("dilutedshout").alias("fi_out_dilut"), F.lit(1).alias("batchid"), "companyid", "pts")
    rejected = found.filter(F.col("sk_companyid").isNull()).select(
        "filename", "lineno", "conameorcik", "ref_status")
    return ok, rejected


def distinct_fin_lines(lines: DataFrame) -> DataFrame:
    """FIN records with identical lines counted once."""
    fin = finwire.financials(lines)
    return fin.dropDuplicates([c for c in fin.columns if c not in ("filename", "lineno")])


PROSPECT_ATTRIBUTES = [
    "lastname", "firstname", "middleinitial", "gender", "addressline1", "addressline2", "postalcode",
    "city", "state", "country", "phone", "income", "numbercars", "numberchildren", "maritalstatus",
    "age", "creditrating", "ownorrentflag", "employer", "numbercreditcards", "networth",
]


def prospect_snapshot(prospects: DataFrame, batch: int, batch_key: int) -> DataFrame:
    """One batch's prospect list, one row per agency id, dated and tagged."""
    return (prospects.filter(F.col("batchid") == batch).dropDuplicates(["agencyid"])
            .select("agencyid", F.lit(batch_key).alias("sk_recorddateid"),
                    F.lit(batch_key).alias("sk_updatedateid"), F.lit(batch).alias("batchid"),
                    *PROSPECT_ATTRIBUTES, cleanse.marketing_nameplate().alias("marketingnameplate")))


CUSTOMER_ATTRS = [
    "c_tax_id", "c_gndr", "c_tier", "c_dob", "c_l_name", "c_f_name", "c_m_name", "c_adline1",
    "c_adline2", "c_zipcode", "c_city", "c_state_prov", "c_ctry", "c_prim_email", "c_alt_email",
    "phone1", "phone2", "phone3", "c_lcl_tx_id", "c_nat_tx_id",
]

DIM_CUSTOMER_COLUMNS = [
    "sk_customerid", "customerid", "taxid", "status", "lastname", "firstname", "middleinitial",
    "gender", "tier", "dob", "addressline1", "addressline2", "postalcode", "city", "stateprov",
    "country", "phone1", "phone2", "phone3", "email1", "email2", "nationaltaxid", "localtaxid",
    "agencyid", "creditrating", "networth", "marketingnameplate", "iscurrent", "batchid",
    "effectivedate", "enddate",
]

# Order of action types sharing one timestamp.
ACTION_RANK = {"NEW": 0, "ADDACCT": 0, "UPDCUST": 1, "UPDACCT": 1, "CLOSEACCT": 2, "INACT": 3}


def action_rank() -> F.Column:
    return cleanse.decode(F.col("actiontype"), {k: str(v) for k, v in ACTION_RANK.items()}).cast("int")


def phones_from_parts(pattern: str = "c_p_{n}_{part}", names=("ctry_code", "area_code", "local", "ext")) -> dict:
    """Formatted ``phone1..3`` from their parts, named by ``pattern``."""
    return {f"phone{n}": cleanse.phone(*[F.col(pattern.format(n=n, part=p)) for p in names]) for n in (1, 2, 3)}


def customer_columns() -> list[F.Column]:
    """Customer attribute columns in warehouse names from filled action states."""
    return [
        F.col("c_id").alias("customerid"), F.col("c_tax_id").alias("taxid"), "status",
        F.col("c_l_name").alias("lastname"), F.col("c_f_name").alias("firstname"),
        F.col("c_m_name").alias("middleinitial"), cleanse.gender(F.col("c_gndr")).alias("gender"),
        F.col("c_tier").alias("tier"), F.col("c_dob").alias("dob"),
        F.col("c_adline1").alias("addressline1"), F.col("c_adline2").alias("addressline2"),
        F.col("c_zipcode").alias("postalcode"), F.col("c_city").alias("city"),
        F.col("c_state_prov").alias("stateprov"), F.col("c_ctry").alias("country"),
        "phone1", "phone2", "phone3", F.col("c_prim_email").alias("email1"),
        F.col("c_alt_email").alias("email2"), F.col("c_nat_tx_id").alias("nationaltaxid"),
        F.col("c_lcl_tx_id").alias("localtaxid"),
    ]


def enrich_current(customers: DataFrame, prospects: DataFrame) -> DataFrame:
    """Prospect attributes of the lowest matching agency id, on current versions only."""
    fields = [a for a, _ in PERSON_FIELDS]
    current = customers.filter(F.col("iscurrent"))
    matched = match_entities(current, prospects, fields, fields,
                             {"agencyid": "agencyid", "creditrating": "creditrating",
                              "networth": "networth", "marketingnameplate": "marketingnameplate"},
                             pick="agencyid")
    past = customers.filter(~F.col("iscurrent")).withColumns({
        "agencyid": F.lit(None).cast("string"), "creditrating": F.lit(None).cast("int"),
        "networth": F.lit(None).cast("bigint"), "marketingnameplate": F.lit(None).cast("string")})
    return matched.unionByName(past)


def customer_states(actions: DataFrame) -> DataFrame:
    """Filled, day-consolidated customer states from NEW, UPDCUST and INACT actions."""
    # Repeated actions change no state, so they needn't be removed first.
    ev = (actions.select(*FLAT_COLUMNS)
          .filter(F.col("actiontype").isin("NEW", "UPDCUST", "INACT"))
          .withColumns(phones_from_parts()).withColumn("_rank", action_rank()))
    # Events of one customer at the same instant are ordered by a key of their own values, so the outcome is fixed.
    ties = {"_tie": tie_key(CUSTOMER_ATTRS)}
    ev = ev.withColumns(ties)
    order = ["actionts", "_rank", *ties]
    ev = ev.withColumn("_inactive", F.when(F.col("actiontype") == "INACT", F.lit(1)))
    # All steps work per customer, who has few actions: one shuffle serves them all.
    filled = fill_forward(ev, ["c_id"], order, CUSTOMER_ATTRS + ["_inactive"])
    filled = filled.withColumn("status", F.when(F.col("_inactive") == 1, F.lit("Inactive"))
                               .otherwise(F.lit("Active"))).drop("_inactive")
    return last_state_per_day(filled, ["c_id"], "actionts", order).drop(*ties)


def dim_customer(actions: DataFrame, prospects_b1: DataFrame) -> DataFrame:
    """Customer versions from batch-1 actions, enriched on the current version."""
    versions = build_scd2(customer_states(actions), ["c_id"]).select(
        *customer_columns(), "iscurrent", F.lit(1).alias("batchid"), "effectivedate", "enddate")
    enriched = enrich_current(versions, prospects_b1)
    return assign_surrogate_keys(enriched, ["customerid", "effectivedate"], "sk_customerid").select(*DIM_CUSTOMER_COLUMNS)


def customer_alerts(customers: DataFrame, batch: int, batch_date: dt.date) -> DataFrame:
    """Invalid tier and out-of-range birth date alerts, one per version and rule."""
    bd = F.lit(batch_date)
    return cleanse.alerts(customers, "DimCustomer", batch, [
        ("Invalid customer tier", F.col("tier").isNotNull() & ~F.col("tier").isin(1, 2, 3),
         F.concat(F.lit("C_ID = "), F.col("customerid").cast("string"), F.lit(", C_TIER = "),
                  F.col("tier").cast("string"))),
        ("DOB out of range", (F.col("dob") > bd) | (F.col("dob") < F.add_months(bd, -1200)),
         F.concat(F.lit("C_ID = "), F.col("customerid").cast("string"), F.lit(", C_DOB = "),
                  F.date_format("dob", "yyyy-MM-dd"))),
    ])


# Account values that order events of one account at the same instant.
ACCOUNT_TIES = ["ca_name", "ca_tax_st", "ca_b_id", "c_id", "status"]

DIM_ACCOUNT_COLUMNS = [
    "sk_accountid", "accountid", "sk_brokerid", "sk_customerid", "status", "accountdesc",
    "taxstatus", "iscurrent", "batchid", "effectivedate", "enddate",
]


def account_states(actions: DataFrame) -> DataFrame:
    """Filled, day-consolidated account states, including owners' deactivations."""
    flat = actions.select(*FLAT_COLUMNS)
    own = (flat.filter(F.col("actiontype").isin("NEW", "ADDACCT", "UPDACCT", "CLOSEACCT")
                       & F.col("ca_id").isNotNull())
           .select("ca_id", "c_id", "actiontype", "actionts", "ca_name", "ca_tax_st", "ca_b_id",
                   F.when(F.col("actiontype").isin("NEW", "ADDACCT"), F.lit("Active"))
                   .when(F.col("actiontype") == "CLOSEACCT", F.lit("Inactive")).alias("status")))
    opened = (own.filter(F.col("actiontype").isin("NEW", "ADDACCT"))
              .groupBy("ca_id").agg(F.min("actionts").alias("_opened"), F.min_by("c_id", F.struct("actionts", "c_id")).alias("_owner")))
    inact = flat.filter(F.col("actiontype") == "INACT").select(F.col("c_id").alias("_ic"), F.col("actionts").alias("_its"))
    owner_off = (opened.join(inact, (F.col("_owner") == F.col("_ic")) & (F.col("_opened") <= F.col("_its")))
                 .select("ca_id", F.col("_owner").alias("c_id"), F.lit("INACT").alias("actiontype"),
                         F.col("_its").alias("actionts"), F.lit(None).cast("string").alias("ca_name"),
                         F.lit(None).cast("int").alias("ca_tax_st"), F.lit(None).cast("bigint").alias("ca_b_id"),
                         F.lit("Inactive").alias("status")))
    ev = own.unionByName(owner_off).withColumn("_rank", action_rank())
    # Events of one account at the same instant are ordered by a key of their own values, so the outcome is fixed.
    ties = {"_tie": tie_key(ACCOUNT_TIES)}
    ev = ev.withColumns(ties)
    order = ["actionts", "_rank", *ties]
    filled = fill_forward(ev, ["ca_id"], order, ["c_id", "ca_name", "ca_tax_st", "ca_b_id", "status"])
    live = filled.filter(F.col("status").isNotNull())
    return last_state_per_day(live, ["ca_id"], "actionts", order).drop(*ties)


def dim_account(actions: DataFrame, dimbroker: DataFrame, dimcustomer: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Account versions split at their owner's versions; (rows, periods with unknown broker)."""
    versions = build_scd2(account_states(actions), ["ca_id"])
    split = intersect_versions(versions, dimcustomer, "c_id", "customerid", {"sk_customerid": "sk_customerid"})
    brokers = dimbroker.select(F.col("brokerid").alias("_bid"), "sk_brokerid")
    joined = split.join(brokers, F.col("ca_b_id") == F.col("_bid"), "left")
    periods = joined.select(
        F.col("ca_id").alias("accountid"), "sk_brokerid", "sk_customerid", "status",
        F.col("ca_name").alias("accountdesc"), F.col("ca_tax_st").alias("taxstatus"),
        (F.col("enddate") == open_end()).alias("iscurrent"), F.lit(1).alias("batchid"),
        "effectivedate", "enddate", "ca_b_id")
    # Periods with an unknown broker are numbered last, so both results come from one pass.
    unknown = F.col("sk_brokerid").isNull()
    keyed = assign_surrogate_keys(periods, [unknown, "accountid", "effectivedate"], "sk_accountid")
    return (keyed.filter(~unknown).select(*DIM_ACCOUNT_COLUMNS),
            keyed.filter(unknown).select("accountid", "ca_b_id", "effectivedate", "enddate"))


# The calendar dimension's columns for 1950-01-01 .. 2024-12-31, in DuckDB SQL.
CALENDAR_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS sk_dateid, CAST(d AS DATE) AS datevalue,
       strftime(d, '%B') || ' ' || CAST(day(d) AS VARCHAR) || ', ' || CAST(year(d) AS VARCHAR) AS datedesc,
       CAST(year(d) AS INTEGER) AS calendaryearid, CAST(year(d) * 10 + quarter(d) AS INTEGER) AS calendarqtrid,
       CAST(year(d) * 100 + month(d) AS INTEGER) AS calendarmonthid, CAST(isodow(d) AS INTEGER) AS dayofweeknum
FROM generate_series(DATE '1950-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS t(d)
"""

# Brokers of the staff list numbered by broker id, in DuckDB SQL over ``hr_employees``.
BROKERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY employeeid) AS BIGINT) AS sk_brokerid, employeeid AS brokerid, managerid,
       employeefirstname AS firstname, employeelastname AS lastname, employeemi AS middleinitial,
       employeebranch AS branch, employeeoffice AS office, employeephone AS phone, TRUE AS iscurrent,
       1 AS batchid, DATE '1950-01-01' AS effectivedate, DATE '9999-12-31' AS enddate
FROM (SELECT DISTINCT ON (employeeid) * FROM hr_employees)
WHERE employeejobcode = 314
"""


# The marketing nameplate of a prospect row, as a DuckDB SQL expression.
NAMEPLATE_SQL = """nullif(concat_ws('+',
         CASE WHEN networth > 1000000 OR income > 200000 THEN 'HighValue' END,
         CASE WHEN numberchildren > 3 OR numbercreditcards > 5 THEN 'Expenses' END,
         CASE WHEN age > 45 THEN 'Boomer' END,
         CASE WHEN income < 50000 OR creditrating < 600 OR networth < 100000 THEN 'MoneyAlert' END,
         CASE WHEN numbercars > 3 OR numbercreditcards > 7 THEN 'Spender' END,
         CASE WHEN age < 25 AND networth > 1000000 THEN 'Inherited' END), '')"""

# Batch-1 prospects with dates and nameplates, in DuckDB SQL over ``prospects``.
PROSPECT_LOAD_SQL = """
SELECT agencyid, 20190630 AS sk_recorddateid, 20190630 AS sk_updatedateid, 1 AS batchid,
       lastname, firstname, middleinitial, gender, addressline1, addressline2, postalcode, city, state, country,
       phone, income, numbercars, numberchildren, maritalstatus, age, creditrating, ownorrentflag, employer,
       numbercreditcards, networth, """ + NAMEPLATE_SQL + """ AS marketingnameplate
FROM (SELECT DISTINCT ON (agencyid) * FROM prospects WHERE batchid = 1)
"""

_RATINGS_SQL = ", ".join(f"'{r}'" for r in cleanse.VALID_RATINGS)

# Company versions from CMP lines (last record per day, half-open validity), in DuckDB SQL over ``finwire``.
COMPANY_VERSIONS_SQL = f"""
WITH cmp AS (
  SELECT filename, lineno, CAST(try_strptime(substr(line, 1, 15), '%Y%m%d-%H%M%S') AS TIMESTAMP) AS pts,
         nullif(trim(substr(line, 19, 60)), '') AS companyname,
         TRY_CAST(nullif(trim(substr(line, 79, 10)), '') AS BIGINT) AS cik,
         nullif(trim(substr(line, 89, 4)), '') AS status, nullif(trim(substr(line, 93, 2)), '') AS industryid,
         nullif(trim(substr(line, 95, 4)), '') AS sprating,
         CAST(try_strptime(nullif(trim(substr(line, 99, 8)), ''), '%Y%m%d') AS DATE) AS foundingdate,
         nullif(trim(substr(line, 107, 80)), '') AS addressline1, nullif(trim(substr(line, 187, 80)), '') AS addressline2,
         nullif(trim(substr(line, 267, 12)), '') AS postalcode, nullif(trim(substr(line, 279, 25)), '') AS city,
         nullif(trim(substr(line, 304, 20)), '') AS stateprovince, nullif(trim(substr(line, 324, 24)), '') AS country,
         nullif(trim(substr(line, 348, 46)), '') AS ceoname, nullif(trim(substr(line, 394, 150)), '') AS description
  FROM finwire WHERE substr(line, 16, 3) = 'CMP'),
daily AS (
  SELECT * FROM cmp WHERE cik IS NOT NULL AND pts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cik, CAST(pts AS DATE) ORDER BY pts DESC, filename DESC, lineno DESC) = 1),
v AS (
  SELECT *, CAST(pts AS DATE) AS eff,
         coalesce(lead(CAST(pts AS DATE)) OVER (PARTITION BY cik ORDER BY pts), DATE '9999-12-31') AS en
  FROM daily)
SELECT CAST(row_number() OVER (ORDER BY cik, eff) AS BIGINT) AS sk_companyid, cik AS companyid,
       CASE status WHEN 'ACTV' THEN 'Active' WHEN 'INAC' THEN 'Inactive' END AS status,
       companyname AS name, industryid,
       CASE WHEN sprating IN ({_RATINGS_SQL}) THEN sprating END AS sprating,
       CASE WHEN sprating IS NULL THEN TRUE WHEN sprating NOT IN ({_RATINGS_SQL}) THEN NULL
            ELSE NOT (sprating LIKE 'A%' OR sprating LIKE 'BBB%') END AS islowgrade,
       ceoname AS ceo, addressline1, addressline2, postalcode, city, stateprovince AS stateprov, country,
       description, foundingdate, en = DATE '9999-12-31' AS iscurrent, 1 AS batchid, eff AS effectivedate,
       en AS enddate
FROM v
"""


# Security versions split at their issuer's company versions, in DuckDB SQL over ``finwire`` and ``dimcompany``.
SECURITY_VERSIONS_SQL = "WITH " + finwire.ISSUER_ALIASES_SQL + """,
sec AS (
  SELECT filename, lineno, CAST(try_strptime(substr(line, 1, 15), '%Y%m%d-%H%M%S') AS TIMESTAMP) AS pts,
         nullif(trim(substr(line, 19, 15)), '') AS symbol, nullif(trim(substr(line, 34, 6)), '') AS issuetype,
         nullif(trim(substr(line, 40, 4)), '') AS status, nullif(trim(substr(line, 44, 70)), '') AS name,
         nullif(trim(substr(line, 114, 6)), '') AS exid,
         TRY_CAST(nullif(trim(substr(line, 120, 13)), '') AS BIGINT) AS shout,
         CAST(try_strptime(nullif(trim(substr(line, 133, 8)), ''), '%Y%m%d') AS DATE) AS ftd,
         CAST(try_strptime(nullif(trim(substr(line, 141, 8)), ''), '%Y%m%d') AS DATE) AS fte,
         TRY_CAST(nullif(trim(substr(line, 149, 12)), '') AS DECIMAL(10, 2)) AS dividend,
         nullif(trim(substr(line, 161, 60)), '') AS ref
  FROM finwire WHERE substr(line, 16, 3) = 'SEC'),
daily AS (SELECT * FROM sec WHERE symbol IS NOT NULL AND pts IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY symbol, CAST(pts AS DATE)
                                     ORDER BY pts DESC, filename DESC, lineno DESC) = 1),
v AS (SELECT *, CAST(pts AS DATE) AS eff,
             coalesce(lead(CAST(pts AS DATE)) OVER (PARTITION BY symbol ORDER BY pts), DATE '9999-12-31') AS en,
             CASE WHEN regexp_full_match(ref, '[0-9]+')
                  THEN (SELECT cik FROM ciks WHERE ciks.cik = TRY_CAST(daily.ref AS BIGINT))
                  ELSE (SELECT CASE WHEN n = 1 THEN cik END FROM names WHERE names.name = daily.ref) END AS companyid
      FROM daily),
split AS (SELECT v.*, c.sk_companyid, greatest(v.eff, c.effectivedate) AS e2, least(v.en, c.enddate) AS n2
          FROM v JOIN dimcompany c ON c.companyid = v.companyid AND v.eff < c.enddate AND c.effectivedate < v.en)
SELECT CAST(row_number() OVER (ORDER BY symbol, e2) AS BIGINT) AS sk_securityid, symbol, issuetype AS issue,
       CASE status WHEN 'ACTV' THEN 'Active' WHEN 'INAC' THEN 'Inactive' END AS status, name, exid AS exchangeid,
       sk_companyid, shout AS sharesoutstanding, ftd AS firsttrade, fte AS firsttradeonexchange, dividend,
       n2 = DATE '9999-12-31' AS iscurrent, 1 AS batchid, e2 AS effectivedate, n2 AS enddate
FROM split
"""


def _phone_sql(n: int) -> str:
    parts = {p: f"c_p_{n}_{p}" for p in ("ctry_code", "area_code", "local", "ext")}
    return (f"CASE WHEN {parts['local']} IS NULL THEN NULL ELSE "
            f"(CASE WHEN {parts['ctry_code']} IS NOT NULL AND {parts['area_code']} IS NOT NULL "
            f"THEN '+' || {parts['ctry_code']} || ' (' || {parts['area_code']} || ') ' || {parts['local']} "
            f"WHEN {parts['area_code']} IS NOT NULL THEN '(' || {parts['area_code']} || ') ' || {parts['local']} "
            f"ELSE {parts['local']} END) || coalesce({parts['ext']}, '') END")


_FILLED = ["c_tax_id", "c_gndr", "c_tier", "c_dob", "c_l_name", "c_f_name", "c_m_name", "c_adline1", "c_adline2",
           "c_zipcode", "c_city", "c_state_prov", "c_ctry", "c_prim_email", "c_alt_email", "phone1", "phone2",
           "phone3", "c_lcl_tx_id", "c_nat_tx_id"]

# Customer versions from accepted batch-1 actions with current-version enrichment, in DuckDB SQL over
# ``customer_actions`` and ``prospects``.
CUSTOMER_VERSIONS_SQL = f"""
WITH f AS (SELECT {flat_select_sql()}, nullif(customer.c_tier, '') AS raw_tier FROM customer_actions),
acc AS (SELECT DISTINCT * EXCLUDE (raw_tier) FROM f WHERE NOT coalesce({ACTION_BROKEN_SQL}, FALSE)),
ev0 AS (SELECT *, {_phone_sql(1)} AS phone1, {_phone_sql(2)} AS phone2, {_phone_sql(3)} AS phone3,
               CASE actiontype WHEN 'NEW' THEN 0 WHEN 'UPDCUST' THEN 1 ELSE 3 END AS rk
        FROM acc WHERE actiontype IN ('NEW', 'UPDCUST', 'INACT')),
ev AS (SELECT *, {tie_key_sql(_FILLED)} AS tie FROM ev0),
filled AS (SELECT c_id, actionts, rk, {", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in _FILLED)},
                  max(CASE WHEN actiontype = 'INACT' THEN 1 ELSE 0 END) OVER w AS inact
                  , tie
           FROM ev WINDOW w AS (PARTITION BY c_id ORDER BY actionts, rk, tie
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
daily AS (SELECT * FROM filled QUALIFY row_number() OVER (PARTITION BY c_id, CAST(actionts AS DATE)
                                                          ORDER BY actionts DESC, rk DESC, tie DESC) = 1),
v AS (SELECT *, CAST(actionts AS DATE) AS eff,
             coalesce(lead(CAST(actionts AS DATE)) OVER (PARTITION BY c_id ORDER BY actionts), DATE '9999-12-31') AS en
      FROM daily),
p AS (SELECT *, {NAMEPLATE_SQL} AS plate,
             row_number() OVER (PARTITION BY upper(lastname), upper(firstname), upper(addressline1),
                                upper(coalesce(addressline2, '')), upper(postalcode) ORDER BY agencyid) AS rn
      FROM (SELECT DISTINCT ON (agencyid) * FROM prospects WHERE batchid = 1)),
e AS (SELECT v.*, p.agencyid, p.creditrating, p.networth, p.plate
      FROM v LEFT JOIN p ON v.en = DATE '9999-12-31' AND p.rn = 1
        AND upper(v.c_l_name) = upper(p.lastname) AND upper(v.c_f_name) = upper(p.firstname)
        AND upper(v.c_adline1) = upper(p.addressline1)
        AND upper(coalesce(v.c_adline2, '')) = upper(coalesce(p.addressline2, ''))
        AND upper(v.c_zipcode) = upper(p.postalcode))
SELECT CAST(row_number() OVER (ORDER BY c_id, eff) AS BIGINT) AS sk_customerid, c_id AS customerid, c_tax_id AS taxid,
       CASE WHEN inact = 1 THEN 'Inactive' ELSE 'Active' END AS status, c_l_name AS lastname, c_f_name AS firstname,
       c_m_name AS middleinitial, CASE WHEN upper(c_gndr) IN ('M', 'F') THEN upper(c_gndr) ELSE 'U' END AS gender,
       c_tier AS tier, c_dob AS dob, c_adline1 AS addressline1, c_adline2 AS addressline2, c_zipcode AS postalcode,
       c_city AS city, c_state_prov AS stateprov, c_ctry AS country, phone1, phone2, phone3,
       c_prim_email AS email1, c_alt_email AS email2, c_nat_tx_id AS nationaltaxid, c_lcl_tx_id AS localtaxid,
       agencyid, creditrating, networth, plate AS marketingnameplate, en = DATE '9999-12-31' AS iscurrent,
       1 AS batchid, eff AS effectivedate, en AS enddate
FROM e
"""


# Account versions from accepted batch-1 actions split at their owner's versions, in DuckDB SQL over
# ``customer_actions``, ``dimcustomer`` and ``dimbroker``.
ACCOUNT_VERSIONS_SQL = f"""
WITH f AS (SELECT {flat_select_sql()}, nullif(customer.c_tier, '') AS raw_tier FROM customer_actions),
acc AS (SELECT DISTINCT * EXCLUDE (raw_tier) FROM f WHERE NOT coalesce({ACTION_BROKEN_SQL}, FALSE)),
own AS (SELECT ca_id, c_id, actiontype, actionts, ca_name, ca_tax_st, ca_b_id,
               CASE WHEN actiontype IN ('NEW', 'ADDACCT') THEN 'Active'
                    WHEN actiontype = 'CLOSEACCT' THEN 'Inactive' END AS status
        FROM acc WHERE actiontype IN ('NEW', 'ADDACCT', 'UPDACCT', 'CLOSEACCT') AND ca_id IS NOT NULL),
opened AS (SELECT ca_id, min(actionts) AS opened, arg_min(c_id, (actionts, c_id)) AS owner
           FROM own WHERE actiontype IN ('NEW', 'ADDACCT') GROUP BY ca_id),
off AS (SELECT o.ca_id, o.owner AS c_id, 'INACT' AS actiontype, i.actionts, NULL AS ca_name,
               CAST(NULL AS INTEGER) AS ca_tax_st, CAST(NULL AS BIGINT) AS ca_b_id, 'Inactive' AS status
        FROM opened o JOIN (SELECT c_id, actionts FROM acc WHERE actiontype = 'INACT') i
          ON i.c_id = o.owner AND o.opened <= i.actionts),
ev AS (SELECT *, CASE actiontype WHEN 'NEW' THEN 0 WHEN 'ADDACCT' THEN 0 WHEN 'UPDACCT' THEN 1
                                 WHEN 'CLOSEACCT' THEN 2 ELSE 3 END AS rk, {tie_key_sql(ACCOUNT_TIES)} AS tie
       FROM (SELECT * FROM own UNION ALL SELECT * FROM off)),
filled AS (SELECT ca_id, actionts, rk, last_value(c_id IGNORE NULLS) OVER w AS c_id,
                  last_value(ca_name IGNORE NULLS) OVER w AS ca_name,
                  last_value(ca_tax_st IGNORE NULLS) OVER w AS ca_tax_st,
                  last_value(ca_b_id IGNORE NULLS) OVER w AS ca_b_id,
                  last_value(status IGNORE NULLS) OVER w AS status
                  , tie
           FROM ev WINDOW w AS (PARTITION BY ca_id ORDER BY actionts, rk, tie
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
daily AS (SELECT * FROM filled WHERE status IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY ca_id, CAST(actionts AS DATE)
                                     ORDER BY actionts DESC, rk DESC, tie DESC) = 1),
v AS (SELECT *, CAST(actionts AS DATE) AS eff,
             coalesce(lead(CAST(actionts AS DATE)) OVER (PARTITION BY ca_id ORDER BY actionts), DATE '9999-12-31') AS en
      FROM daily),
split AS (SELECT v.*, c.sk_customerid, greatest(v.eff, c.effectivedate) AS e2, least(v.en, c.enddate) AS n2
          FROM v JOIN dimcustomer c ON c.customerid = v.c_id AND v.eff < c.enddate AND c.effectivedate < v.en)
SELECT CAST(row_number() OVER (ORDER BY s.ca_id, s.e2) AS BIGINT) AS sk_accountid, s.ca_id AS accountid,
       b.sk_brokerid, s.sk_customerid, s.status, s.ca_name AS accountdesc, s.ca_tax_st AS taxstatus,
       s.n2 = DATE '9999-12-31' AS iscurrent, 1 AS batchid, s.e2 AS effectivedate, s.n2 AS enddate
FROM split s JOIN dimbroker b ON b.brokerid = s.ca_b_id
"""


# The prospect list merged over all batches (NULL equal to NULL when dating changes), in DuckDB SQL over ``prospects``.
PROSPECT_MERGE_SQL = f"""
WITH snap AS (SELECT DISTINCT ON (agencyid, batchid) * FROM prospects),
dated AS (SELECT *, CASE batchid WHEN 1 THEN 20190630 WHEN 2 THEN 20190701 ELSE 20190702 END AS bkey,
                 struct_pack({", ".join(PROSPECT_ATTRIBUTES)}) AS attrs FROM snap),
flagged AS (SELECT *, coalesce(lag(attrs) OVER (PARTITION BY agencyid ORDER BY batchid) IS DISTINCT FROM attrs, TRUE)
                      AS changed FROM dated),
last AS (SELECT * FROM flagged QUALIFY row_number() OVER (PARTITION BY agencyid ORDER BY batchid DESC) = 1),
upd AS (SELECT agencyid, max(bkey) AS ukey, max(batchid) AS ubatch FROM flagged WHERE changed GROUP BY agencyid)
SELECT agencyid, bkey AS sk_recorddateid, ukey AS sk_updatedateid, ubatch AS batchid, lastname, income, networth,
       creditrating, age, {NAMEPLATE_SQL} AS marketingnameplate
FROM (SELECT l.*, u.ukey, u.ubatch FROM last l JOIN upd u USING (agencyid))
"""


def _cdc_phone_sql(n: int) -> str:
    c, a, l, e = (f"nullif(c_{p}_{n}, '')" for p in ("ctry", "area", "local", "ext"))
    return (f"CASE WHEN {l} IS NULL THEN NULL ELSE (CASE WHEN {c} IS NOT NULL AND {a} IS NOT NULL "
            f"THEN '+' || {c} || ' (' || {a} || ') ' || {l} WHEN {a} IS NOT NULL THEN '(' || {a} || ') ' || {l} "
            f"ELSE {l} END) || coalesce({e}, '') END")


def _new_customer_versions_sql(batch: int, day: str, prior: str) -> str:
    return f"""
new{batch} AS (
  SELECT (SELECT max(sk_customerid) FROM {prior}) + row_number() OVER (ORDER BY ch.c_id) AS sk_customerid,
         ch.c_id AS customerid, CASE ch.c_st_id WHEN 'ACTV' THEN 'Active' WHEN 'INAC' THEN 'Inactive' END AS status,
         ch.c_l_name AS lastname,
         CASE WHEN upper(ch.c_gndr) IN ('M', 'F') THEN upper(ch.c_gndr) ELSE 'U' END AS gender, ch.c_tier AS tier,
         {_cdc_phone_sql(1)} AS phone1, ch.c_email_1 AS email1, p.agencyid, p.plate AS marketingnameplate,
         {batch} AS batchid, DATE '{day}' AS effectivedate
  FROM ch LEFT JOIN (SELECT *, {NAMEPLATE_SQL} AS plate,
                            row_number() OVER (PARTITION BY upper(lastname), upper(firstname), upper(addressline1),
                                               upper(coalesce(addressline2, '')), upper(postalcode)
                                               ORDER BY agencyid) AS rn
                     FROM (SELECT DISTINCT ON (agencyid) * FROM prospects WHERE batchid = {batch})) p
    ON p.rn = 1 AND upper(ch.c_l_name) = upper(p.lastname) AND upper(ch.c_f_name) = upper(p.firstname)
   AND upper(ch.c_adline1) = upper(p.addressline1)
   AND upper(coalesce(ch.c_adline2, '')) = upper(coalesce(p.addressline2, ''))
   AND upper(ch.c_zipcode) = upper(p.postalcode)
  WHERE ch.batchid = {batch})"""


# Customer versions after the change batches (highest sequence per customer and batch wins), in DuckDB SQL
# over ``customer_actions``, ``customer_cdc`` and ``prospects``.
CUSTOMER_CHANGES_SQL = f"""
WITH h AS ({CUSTOMER_VERSIONS_SQL}),
ch AS (SELECT * FROM (SELECT DISTINCT * FROM customer_cdc WHERE batchid IN (2, 3) AND cdc_flag IN ('I', 'U'))
       QUALIFY row_number() OVER (PARTITION BY batchid, c_id ORDER BY cdc_dsn DESC) = 1),
{_new_customer_versions_sql(2, "2019-07-01", "h")},
upto2 AS (SELECT sk_customerid FROM h UNION ALL SELECT sk_customerid FROM new2),
{_new_customer_versions_sql(3, "2019-07-02", "upto2")},
allv AS (SELECT sk_customerid, customerid, status, lastname, gender, tier, phone1, email1, agencyid,
                marketingnameplate, batchid, effectivedate FROM h
         UNION ALL SELECT * FROM new2 UNION ALL SELECT * FROM new3)
SELECT sk_customerid, customerid, status, lastname, gender, tier, phone1, email1, agencyid, marketingnameplate,
       en = DATE '9999-12-31' AS iscurrent, batchid, effectivedate, en AS enddate
FROM (SELECT *, coalesce(lead(effectivedate) OVER (PARTITION BY customerid ORDER BY effectivedate),
                         DATE '9999-12-31') AS en FROM allv)
"""


def _account_batch_sql(batch: int, day: str, prior: str, customers_after: str) -> str:
    """New account versions of one change batch over the account state ``prior`` (all versions so far)."""
    return f"""
cur{batch} AS (SELECT p.accountid, p.sk_accountid, p.accountdesc, p.taxstatus, p.status, b.brokerid,
                      c.customerid AS owner
               FROM (SELECT * FROM {prior} WHERE enddate = DATE '9999-12-31') p
               JOIN custall c ON c.sk_customerid = p.sk_customerid
               LEFT JOIN dimbroker b ON b.sk_brokerid = p.sk_brokerid),
ach{batch} AS (SELECT * FROM (SELECT DISTINCT * FROM account_cdc WHERE batchid = {batch} AND cdc_flag IN ('I', 'U'))
               QUALIFY row_number() OVER (PARTITION BY ca_id ORDER BY cdc_dsn DESC) = 1),
touched{batch} AS (SELECT ca_id AS accountid FROM ach{batch}
                   UNION SELECT accountid FROM cur{batch}
                         WHERE owner IN (SELECT customerid FROM custall WHERE batchid = {batch})),
val{batch} AS (
  SELECT t.accountid,
         CASE WHEN a.ca_id IS NOT NULL THEN a.ca_c_id ELSE c.owner END AS owner,
         CASE WHEN a.ca_id IS NOT NULL THEN a.ca_name ELSE c.accountdesc END AS accountdesc,
         CASE WHEN a.ca_id IS NOT NULL THEN a.ca_tax_st ELSE c.taxstatus END AS taxstatus,
         CASE WHEN a.ca_id IS NOT NULL THEN a.ca_b_id ELSE c.brokerid END AS brokerid,
         CASE WHEN a.ca_id IS NOT NULL THEN (CASE a.ca_st_id WHEN 'ACTV' THEN 'Active' WHEN 'INAC' THEN 'Inactive' END)
              ELSE c.status END AS status0
  FROM touched{batch} t LEFT JOIN ach{batch} a ON a.ca_id = t.accountid LEFT JOIN cur{batch} c ON c.accountid = t.accountid),
own{batch} AS (SELECT * FROM {customers_after} WHERE iscurrent),
new{batch} AS (
  SELECT (SELECT max(sk_accountid) FROM {prior}) + row_number() OVER (ORDER BY v.accountid) AS sk_accountid,
         v.accountid, b.sk_brokerid, o.sk_customerid,
         CASE WHEN o.status = 'Inactive' THEN 'Inactive' ELSE v.status0 END AS status,
         v.accountdesc, v.taxstatus, {batch} AS batchid, DATE '{day}' AS effectivedate
  FROM val{batch} v JOIN own{batch} o ON o.customerid = v.owner
  JOIN dimbroker b ON b.brokerid = v.brokerid AND b.iscurrent),
acct{batch} AS (SELECT sk_accountid, accountid, sk_brokerid, sk_customerid, status, accountdesc, taxstatus, batchid,
                       effectivedate,
                       CASE WHEN enddate = DATE '9999-12-31' AND accountid IN (SELECT accountid FROM new{batch})
                            THEN DATE '{day}' ELSE enddate END AS enddate
                FROM {prior}
                UNION ALL SELECT *, DATE '9999-12-31' AS enddate FROM new{batch})"""


# Account versions after the change batches, in DuckDB SQL over the feeds.
ACCOUNT_CHANGES_SQL = f"""
WITH dimbroker AS ({BROKERS_SQL}),
dimcustomer AS ({CUSTOMER_VERSIONS_SQL}),
custall AS ({CUSTOMER_CHANGES_SQL}),
cust2 AS (SELECT *, coalesce(lead(effectivedate) OVER (PARTITION BY customerid ORDER BY effectivedate),
                             DATE '9999-12-31') = DATE '9999-12-31' AS iscurrent
          FROM (SELECT * EXCLUDE (iscurrent, enddate) FROM custall WHERE batchid <= 2)),
acct1 AS (SELECT sk_accountid, accountid, sk_brokerid, sk_customerid, status, accountdesc, taxstatus, batchid,
                 effectivedate, enddate FROM ({ACCOUNT_VERSIONS_SQL})),
{_account_batch_sql(2, "2019-07-01", "acct1", "cust2")},
{_account_batch_sql(3, "2019-07-02", "acct2", "custall")}
SELECT sk_accountid, accountid, sk_brokerid, sk_customerid, status, accountdesc, taxstatus,
       enddate = DATE '9999-12-31' AS iscurrent, batchid, effectivedate, enddate
FROM acct3
"""
