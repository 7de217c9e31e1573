"""Fixed-width finwire postings split into company, security and financial records.

Each line starts with a 15-character posting time ``yyyyMMdd-HHmmss`` and a
3-character record type.  One scan of the lines feeds all three record types;
fields are cut with ``substring`` (a short line yields the part present),
trimmed, and blanks become NULL.  Everything stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Field layouts of the three record types: (name, 1-based start, length).
CMP_LAYOUT = [
    ("companyname", 19, 60), ("cik", 79, 10), ("status", 89, 4), ("industryid", 93, 2),
    ("sprating", 95, 4), ("foundingdate", 99, 8), ("addressline1", 107, 80),
    ("addressline2", 187, 80), ("postalcode", 267, 12), ("city", 279, 25),
    ("stateprovince", 304, 20), ("country", 324, 24), ("ceoname", 348, 46),
    ("description", 394, 150),
]
SEC_LAYOUT = [
    ("symbol", 19, 15), ("issuetype", 34, 6), ("status", 40, 4), ("name", 44, 70),
    ("exid", 114, 6), ("shout", 120, 13), ("firsttradedate", 133, 8),
    ("firsttradeexchg", 141, 8), ("dividend", 149, 12), ("conameorcik", 161, 60),
]
FIN_LAYOUT = [
    ("year", 19, 4), ("quarter", 23, 1), ("qtrstartdate", 24, 8), ("postingdate", 32, 8),
    ("revenue", 40, 17), ("earnings", 57, 17), ("eps", 74, 12), ("dilutedeps", 86, 12),
    ("margin", 98, 12), ("inventory", 110, 17), ("assets", 127, 17), ("liability", 144, 17),
    ("shout", 161, 13), ("dilutedshout", 174, 13), ("conameorcik", 187, 60),
]


def field(line: Column, start: int, length: int) -> Column:
    """Trimmed text of a fixed-width field; blank or missing is NULL."""
    return F.nullif(F.trim(F.substring(line, start, length)), F.lit(""))


def parse_date(text: Column, fmt: str = "yyyyMMdd") -> Column:
    return F.try_to_date(text, fmt)


def parse_pts(line: Column) -> Column:
    """The posting time of a line as a timestamp without time zone."""
    return F.try_to_timestamp(F.substring(line, 1, 15), F.lit("yyyyMMdd-HHmmss")).cast("timestamp_ntz")


def _records(lines: DataFrame, rectype: str, layout, line_col: str) -> DataFrame:
    line = F.col(line_col)
    return (lines.filter(F.substring(line, 16, 3) == F.lit(rectype))
            .select("filename", "lineno", parse_pts(line).alias("pts"),
                    *[field(line, s, n).alias(name) for name, s, n in layout]))


def companies(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """CMP records as typed columns."""
    raw = _records(lines, "CMP", CMP_LAYOUT, line_col)
    return raw.withColumns({
        "cik_text": F.col("cik"),
        "cik": F.col("cik").try_cast("bigint"),
        "foundingdate": parse_date(F.col("foundingdate")),
    })


def securities(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """SEC records as typed columns; ``conameorcik`` stays text."""
    raw = _records(lines, "SEC", SEC_LAYOUT, line_col)
    return raw.withColumns({
        "shout": F.col("shout").try_cast("bigint"),
        "firsttradedate": parse_date(F.col("firsttradedate")),
        "firsttradeexchg": parse_date(F.col("firsttradeexchg")),
        "dividend": F.col("dividend").try_cast(DecimalType(10, 2)),
    })


def financials(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """FIN records as typed columns, values exactly as written."""
    raw = _records(lines, "FIN", FIN_LAYOUT, line_col)
    d15, d10 = DecimalType(15, 2), DecimalType(10, 2)
    return raw.withColumns({
        "year": F.col("year").try_cast("int"),
        "quarter": F.col("quarter").try_cast("int"),
        "qtrstartdate": parse_date(F.col("qtrstartdate")),
        "postingdate": parse_date(F.col("postingdate")),
        "revenue": F.col("revenue").try_cast(d15),
        "earnings": F.col("earnings").try_cast(d15),
        "eps": F.col("eps").try_cast(d10),
        "dilutedeps": F.col("dilutedeps").try_cast(d10),
        "margin": F.col("margin").try_cast(d10),
        "inventory": F.col("inventory").try_cast(d15),
        "assets": F.col("assets").try_cast(d15),
        "liability": F.col("liability").try_cast(d15),
        "shout": F.col("shout").try_cast("bigint"),
        "dilutedshout": F.col("dilutedshout").try_cast("bigint"),
    })


# Security records cut from the fixed-width lines, in DuckDB SQL over the raw ``finwire`` table.
SECURITY_RECORDS_SQL = """
SELECT filename, lineno,
       CAST(try_strptime(substr(line, 1, 15), '%Y%m%d-%H%M%S') AS TIMESTAMP) AS pts,
       nullif(trim(substr(line, 19, 15)), '') AS symbol,
       nullif(trim(substr(line, 34, 6)), '') AS issuetype,
       nullif(trim(substr(line, 40, 4)), '') AS status,
       nullif(trim(substr(line, 44, 70)), '') AS name,
       nullif(trim(substr(line, 114, 6)), '') AS exid,
       TRY_CAST(nullif(trim(substr(line, 120, 13)), '') AS BIGINT) AS shout,
       CAST(try_strptime(nullif(trim(substr(line, 133, 8)), ''), '%Y%m%d') AS DATE) AS firsttradedate,
       CAST(try_strptime(nullif(trim(substr(line, 141, 8)), ''), '%Y%m%d') AS DATE) AS firsttradeexchg,
       TRY_CAST(nullif(trim(substr(line, 149, 12)), '') AS DECIMAL(10, 2)) AS dividend,
       nullif(trim(substr(line, 161, 60)), '') AS conameorcik
FROM finwire
WHERE substr(line, 16, 3) = 'SEC'
"""


# Issuer references resolved by number or exact name, in DuckDB SQL over ``finwire`` (a CTE prefix).
ISSUER_ALIASES_SQL = """
cmp AS (SELECT TRY_CAST(nullif(trim(substr(line, 79, 10)), '') AS BIGINT) AS cik,
               nullif(trim(substr(line, 19, 60)), '') AS name,
               CAST(try_strptime(substr(line, 1, 15), '%Y%m%d-%H%M%S') AS TIMESTAMP) AS pts
        FROM finwire WHERE substr(line, 16, 3) = 'CMP'),
names AS (SELECT name, min(cik) AS cik, count(DISTINCT cik) AS n FROM cmp
          WHERE cik IS NOT NULL AND name IS NOT NULL GROUP BY name),
ciks AS (SELECT cik, min(pts) AS first_pts FROM cmp WHERE cik IS NOT NULL GROUP BY cik)
"""
