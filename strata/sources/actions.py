"""Nested customer-management actions flattened to one row of typed columns.

Each action row carries a ``customer`` struct with optional name, address,
contact, tax and account nodes.  Flattening is a single projection: absent
nodes and empty strings become NULL, other text (even the word ``None``) is
kept, and numeric or date text that does not parse becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six action types of the customer-management feed.
ACTION_TYPES = ["NEW", "ADDACCT", "UPDCUST", "UPDACCT", "CLOSEACCT", "INACT"]

FLAT_COLUMNS = [
    "actiontype", "actionts", "c_id", "c_tax_id", "c_gndr", "c_tier", "c_dob",
    "c_l_name", "c_f_name", "c_m_name", "c_adline1", "c_adline2", "c_zipcode",
    "c_city", "c_state_prov", "c_ctry", "c_prim_email", "c_alt_email",
    "c_p_1_ctry_code", "c_p_1_area_code", "c_p_1_local", "c_p_1_ext",
    "c_p_2_ctry_code", "c_p_2_area_code", "c_p_2_local", "c_p_2_ext",
    "c_p_3_ctry_code", "c_p_3_area_code", "c_p_3_local", "c_p_3_ext",
    "c_lcl_tx_id", "c_nat_tx_id", "ca_id", "ca_tax_st", "ca_b_id", "ca_name",
]


def _text(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def _int_text(c: Column) -> Column:
    return F.trim(_text(c)).try_cast("int")


def staged_actions(actions: DataFrame) -> DataFrame:
    """Flattened actions plus the raw text of the parsed fields (``raw_*``)."""
    cu = F.col("customer")
    name, addr, contact = cu["name"], cu["address"], cu["contactinfo"]
    tax, acct = cu["taxinfo"], cu["account"]
    cols = {
        "actiontype": F.col("actiontype"),
        "raw_actionts": F.col("actionts"),
        "actionts": F.try_to_timestamp(_text(F.col("actionts")),
                                       F.lit("yyyy-MM-dd'T'HH:mm:ss")).cast("timestamp_ntz"),
        "c_id": cu["c_id"].cast("bigint"),
        "c_tax_id": _text(cu["c_tax_id"]),
        "c_gndr": _text(cu["c_gndr"]),
        "raw_c_tier": _text(cu["c_tier"]),
        "c_tier": _int_text(cu["c_tier"]),
        "raw_c_dob": _text(cu["c_dob"]),
        "c_dob": F.try_to_date(_text(cu["c_dob"]), "yyyy-MM-dd"),
        "c_l_name": _text(name["c_l_name"]),
        "c_f_name": _text(name["c_f_name"]),
        "c_m_name": _text(name["c_m_name"]),
        "c_adline1": _text(addr["c_adline1"]),
        "c_adline2": _text(addr["c_adline2"]),
        "c_zipcode": _text(addr["c_zipcode"]),
        "c_city": _text(addr["c_city"]),
        "c_state_prov": _text(addr["c_state_prov"]),
        "c_ctry": _text(addr["c_ctry"]),
        "c_prim_email": _text(contact["c_prim_email"]),
        "c_alt_email": _text(contact["c_alt_email"]),
    }
    for n in (1, 2, 3):
        ph = contact[f"c_phone_{n}"]
        for part in ("ctry_code", "area_code", "local", "ext"):
            cols[f"c_p_{n}_{part}"] = _text(ph[f"c_{part}"])
    cols.update({
        "c_lcl_tx_id": _text(tax["c_lcl_tx_id"]),
        "c_nat_tx_id": _text(tax["c_nat_tx_id"]),
        "ca_id": acct["ca_id"].cast("bigint"),
        "raw_ca_tax_st": _text(acct["ca_tax_st"]),
        "ca_tax_st": _int_text(acct["ca_tax_st"]),
        "ca_b_id": acct["ca_b_id"].cast("bigint"),
        "ca_name": _text(acct["ca_name"]),
    })
    return actions.select(*[c.alias(k) for k, c in cols.items()])


def flatten_actions(actions: DataFrame) -> DataFrame:
    """One row of 36 typed columns per action, repeated rows kept."""
    return staged_actions(actions).select(*FLAT_COLUMNS)


def flat_select_sql() -> str:
    """Select list flattening ``customer`` in DuckDB (empty text is NULL)."""
    t = lambda path: f"nullif(customer.{path}, '')"
    phones = ", ".join(f"{t(f'contactinfo.c_phone_{n}.c_{p}')} AS c_p_{n}_{p}"
                       for n in (1, 2, 3) for p in ("ctry_code", "area_code", "local", "ext"))
    return f"""actiontype,
       CAST(try_strptime(nullif(actionts, ''), '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS actionts,
       customer.c_id AS c_id, {t('c_tax_id')} AS c_tax_id, {t('c_gndr')} AS c_gndr,
       TRY_CAST(trim({t('c_tier')}) AS INTEGER) AS c_tier,
       CAST(try_strptime({t('c_dob')}, '%Y-%m-%d') AS DATE) AS c_dob,
       {t('name.c_l_name')} AS c_l_name, {t('name.c_f_name')} AS c_f_name, {t('name.c_m_name')} AS c_m_name,
       {t('address.c_adline1')} AS c_adline1, {t('address.c_adline2')} AS c_adline2,
       {t('address.c_zipcode')} AS c_zipcode, {t('address.c_city')} AS c_city,
       {t('address.c_state_prov')} AS c_state_prov, {t('address.c_ctry')} AS c_ctry,
       {t('contactinfo.c_prim_email')} AS c_prim_email, {t('contactinfo.c_alt_email')} AS c_alt_email,
       {phones},
       {t('taxinfo.c_lcl_tx_id')} AS c_lcl_tx_id, {t('taxinfo.c_nat_tx_id')} AS c_nat_tx_id,
       customer.account.ca_id AS ca_id, TRY_CAST(trim({t('account.ca_tax_st')}) AS INTEGER) AS ca_tax_st,
       customer.account.ca_b_id AS ca_b_id, {t('account.ca_name')} AS ca_name"""


# Customer actions flattened to 36 typed columns, in DuckDB SQL over ``customer_actions``.
FLAT_ACTIONS_SQL = f"SELECT {flat_select_sql()} FROM customer_actions"

# Customer actions breaking the staging rules, in DuckDB SQL over ``customer_actions``.
REJECTED_ACTIONS_SQL = f"""
WITH f AS (SELECT {flat_select_sql()}, actionts AS raw_ts, nullif(customer.c_tier, '') AS raw_tier
           FROM customer_actions),
r AS (SELECT actiontype, raw_ts, c_id, ca_id, list_filter([
        CASE WHEN actiontype NOT IN ('NEW', 'ADDACCT', 'UPDCUST', 'UPDACCT', 'CLOSEACCT', 'INACT') THEN 'actiontype' END,
        CASE WHEN actionts IS NULL THEN 'actionts' END,
        CASE WHEN c_id < 0 THEN 'c_id' END,
        CASE WHEN raw_tier IS NOT NULL AND (c_tier IS NULL OR c_tier < 0 OR c_tier > 9) THEN 'c_tier' END,
        CASE WHEN actiontype = 'NEW' AND c_tax_id IS NULL THEN 'c_tax_id' END,
        CASE WHEN actiontype = 'NEW' AND c_l_name IS NULL THEN 'c_l_name' END,
        CASE WHEN actiontype = 'NEW' AND c_f_name IS NULL THEN 'c_f_name' END,
        CASE WHEN actiontype = 'NEW' AND c_adline1 IS NULL THEN 'c_adline1' END,
        CASE WHEN actiontype = 'NEW' AND c_zipcode IS NULL THEN 'c_zipcode' END,
        CASE WHEN actiontype = 'NEW' AND c_city IS NULL THEN 'c_city' END,
        CASE WHEN actiontype = 'NEW' AND c_state_prov IS NULL THEN 'c_state_prov' END,
        CASE WHEN actiontype = 'NEW' AND c_dob IS NULL THEN 'c_dob' END,
        CASE WHEN actiontype = 'NEW' AND (ca_tax_st IS NULL OR ca_tax_st < 0) THEN 'ca_tax_st' END,
        CASE WHEN actiontype = 'NEW' AND (ca_b_id IS NULL OR ca_b_id < 0) THEN 'ca_b_id' END
      ], lambda x: x IS NOT NULL) AS broken FROM f)
SELECT actiontype, raw_ts AS actionts, c_id, ca_id, broken FROM r WHERE len(broken) > 0
"""
