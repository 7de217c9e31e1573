"""Cleansing rules: code conformance, phone formatting, marketing tags, alerts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 22 valid S&P rating codes of company postings.
VALID_RATINGS = [
    "AAA", "AA+", "AA", "AA-", "A+", "A", "A-", "BBB+", "BBB", "BBB-",
    "BB+", "BB", "BB-", "B+", "B", "B-", "CCC+", "CCC", "CCC-", "CC", "C", "D",
]

# Status codes of the feeds and their warehouse names.
STATUS_NAMES = {"ACTV": "Active", "INAC": "Inactive"}
TRADE_STATUS_NAMES = {"CMPT": "Completed", "CNCL": "Canceled", "PNDG": "Pending", "SBMT": "Submitted"}
TRADE_TYPE_NAMES = {"TMB": "Market Buy", "TMS": "Market Sell", "TLB": "Limit Buy",
                    "TLS": "Limit Sell", "TSL": "Stop Loss"}


def decode(c: Column, mapping: dict[str, str]) -> Column:
    """Map codes to names; an unknown code gives NULL."""
    expr = None
    for code, name in mapping.items():
        expr = (F.when(c == code, F.lit(name)) if expr is None
                else expr.when(c == code, F.lit(name)))
    return expr


def gender(c: Column) -> Column:
    """Upper-cased M or F, anything else U."""
    u = F.upper(c)
    return F.when(u.isin("M", "F"), u).otherwise(F.lit("U"))


def rating(c: Column) -> Column:
    """A valid rating code, else NULL."""
    return F.when(c.isin(*VALID_RATINGS), c)


def low_grade(c: Column) -> Column:
    """NULL for an invalid rating; true for none or below A/BBB; else false."""
    return (F.when(c.isNull(), F.lit(True))
            .when(~c.isin(*VALID_RATINGS), F.lit(None).cast("boolean"))
            .otherwise(~(c.startswith("A") | c.startswith("BBB"))))


def phone(ctry: Column, area: Column, local: Column, ext: Column) -> Column:
    """'+C (A) L', '(A) L' or 'L' with the extension appended; no local part gives NULL.

    Empty parts count as missing; parts are used as given otherwise.
    """
    ctry, area, local, ext = (F.nullif(p, F.lit("")) for p in (ctry, area, local, ext))
    base = (F.when(local.isNull(), F.lit(None).cast("string"))
            .when(ctry.isNotNull() & area.isNotNull(),
                  F.concat(F.lit("+"), ctry, F.lit(" ("), area, F.lit(") "), local))
            .when(area.isNotNull(), F.concat(F.lit("("), area, F.lit(") "), local))
            .otherwise(local))
    return F.when(ext.isNotNull(), F.concat(base, ext)).otherwise(base)


# Marketing tags of a prospect, in output order, with the condition earning each.
NAMEPLATE_RULES: list[tuple[str, Callable[[Callable[[str], Column]], Column]]] = [
    ("HighValue", lambda c: (c("networth") > 1000000) | (c("income") > 200000)),
    ("Expenses", lambda c: (c("numberchildren") > 3) | (c("numbercreditcards") > 5)),
    ("Boomer", lambda c: c("age") > 45),
    ("MoneyAlert", lambda c: (c("income") < 50000) | (c("creditrating") < 600) | (c("networth") < 100000)),
    ("Spender", lambda c: (c("numbercars") > 3) | (c("numbercreditcards") > 7)),
    ("Inherited", lambda c: (c("age") < 25) & (c("networth") > 1000000)),
]


def nameplate_tags(col: Callable[[str], Column] = F.col) -> list[tuple[str, Column]]:
    return [(tag, rule(col)) for tag, rule in NAMEPLATE_RULES]


def marketing_nameplate(col: Callable[[str], Column] = F.col) -> Column:
    """'+'-joined tags whose condition is true; a NULL condition adds nothing; none gives NULL."""
    parts = [F.when(cond, F.lit(tag)) for tag, cond in nameplate_tags(col)]
    return F.nullif(F.concat_ws("+", *parts), F.lit(""))


def match_key(c: Column, null_as_empty: bool = False) -> Column:
    """Upper-cased matching form of a name or address field."""
    return F.upper(F.coalesce(c, F.lit("")) if null_as_empty else c)


def alerts(df: DataFrame, source: str, batch: int | Column,
           rules: list[tuple[str, Column, Column]]) -> DataFrame:
    """One message-log row per row of ``df`` and rule it breaks.

    ``rules`` holds (message text, breaking condition, payload); a NULL condition
    raises no alert.  All rules are evaluated in a single scan of ``df``.
    """
    structs = [F.when(cond, F.struct(F.lit(text).alias("messagetext"), payload.cast("string").alias("messagedata")))
               for text, cond, payload in rules]
    batch_col = batch if isinstance(batch, Column) else F.lit(batch)
    return (df.select(batch_col.cast("int").alias("batchid"),
                      F.inline(F.array_compact(F.array(*structs))))
            .select(F.localtimestamp().alias("messagedateandtime"), "batchid",
                    F.lit(source).alias("messagesource"), "messagetext",
                    F.lit("Alert").alias("messagetype"), "messagedata"))
