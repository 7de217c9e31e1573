"""Secret scanning with a ledger of what has been scanned.

Every version of every file is addressed by the hash of its content (a blob).
The ledger records which rules, in which version, have seen which blob, and
what they found.  A scan reads only blobs with unseen (blob, rule version)
pairs, appends its findings, and joins the ledger back to all paths.  Copies,
old versions and unchanged files are thus scanned once, and a changed rule
rescans for that rule alone.  Only native expressions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import stored

LEDGER_SCHEMA = "blob string, rules array<string>, findings array<struct<rule:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern and the least length of one group of a match."""

    name: str
    pattern: str
    least: int
    group: int = 0
    version: int = 1

    @property
    def tag(self) -> str:
        return f"{self.name}/{self.version}"


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    # A shorter run can't hold a longer one, so the least length may stand in the pattern.
    Rule("hex", r"[0-9a-f]{32,}", 32),
)
#: Further formats with a fixed, telling prefix.
EXTRA_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}", 40),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 20),
)
RULES = BASE_RULES + EXTRA_RULES


def _pieces(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """One row per match of an unseen rule: its number, the gap before it and its length."""
    for i, rule in enumerate(rules):
        text = F.when(F.array_contains("unseen", rule.tag) & F.col("content").rlike(rule.pattern), F.col("content"))
        blobs = blobs.withColumn(f"text{i}", text)
    for i, rule in enumerate(rules):
        pattern, text = F.lit(rule.pattern), F.col(f"text{i}")
        blobs = (blobs.withColumn(f"gap{i}", F.split(text, rule.pattern, -1))
                 .withColumn(f"hit{i}", F.regexp_extract_all(text, pattern, F.lit(0)))
                 .withColumn(f"value{i}", F.regexp_extract_all(text, pattern, F.lit(rule.group))))

    def lengths(i: int, rule: Rule) -> Column:
        zipped = F.arrays_zip(f"gap{i}", f"hit{i}", f"value{i}")
        pieces = F.transform(zipped, lambda m, n: F.struct(
            F.lit(rule.name).alias("rule"), n.alias("number"), F.length(m[f"gap{i}"]).alias("gap"),
            F.length(m[f"hit{i}"]).alias("size"), (F.length(m[f"value{i}"]) >= rule.least).alias("valid")))
        return F.coalesce(pieces, F.array().cast(
            "array<struct<rule:string,number:int,gap:int,size:int,valid:boolean>>"))

    pieces = F.concat(*[lengths(i, r) for i, r in enumerate(rules)])
    return blobs.select("blob", "unseen", F.explode_outer(pieces).alias("piece")).select("blob", "unseen", "piece.*")


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Scan ``blob``, ``content`` and ``unseen`` (rule tags) into ledger rows.

    Splitting a text at the matches gives the gaps between them; running sums
    of gaps and matches are the positions.  A match whose group is too short
    is dropped and not retried from within.
    """
    order = Window.partitionBy("blob", "rule").orderBy("number")
    end = F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(order)
    found = F.when(F.col("valid"), F.struct("rule", (F.col("end") - F.col("size")).cast("int").alias("start"),
                                            F.col("end").cast("int").alias("end")))
    return (_pieces(blobs, rules).withColumn("end", end)
            .groupBy("blob").agg(F.first("unseen").alias("rules"), F.array_sort(F.collect_list(found)).alias("findings")))


def scan_versions(versions: DataFrame, ledger: str, key: str = "path", content: str = "content",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan all versions that the ledger has not seen; return every row's findings.

    ``versions`` has one row per path and version.  ``ledger`` names a shared
    folder that is created when missing and only ever appended to; pass the
    same folder again and only new content or changed rules are scanned.
    Returns ``key``, ``blob`` and ``findings`` (array of rule, start, end in
    characters, end exclusive) for every input row, repeated rows included.  A
    null text counts as empty.  An empty table scans nothing.
    """
    spark = versions.sparkSession
    nothing = F.from_json(F.lit("{}"), LEDGER_SCHEMA)
    spark.range(0).select(nothing.alias("entry")).select("entry.*").write.mode("ignore").parquet(ledger)
    tags = F.array(*[F.lit(r.tag) for r in rules])
    text = F.coalesce(F.col(f"`{content}`").cast("string"), F.lit(""))
    named = versions.select(F.col(f"`{key}`").alias("key"), text.alias("content"),
                            F.sha2(F.encode(text, "UTF-8"), 256).alias("blob"))
    seen = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
            .groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen")))
    fresh = (named.groupBy("blob").agg(F.first("content").alias("content"))
             .join(seen, "blob", "left")
             .withColumn("unseen", F.array_except(tags, F.coalesce("seen", F.array().cast("array<string>"))))
             .filter(F.size("unseen") > 0))
    scan_blobs(fresh, rules).write.mode("append").parquet(ledger)

    current = reduce(lambda a, b: a | b, [F.array_contains("rules", r.tag) for r in rules])
    valid = F.filter("findings", lambda f: F.array_contains("rules", F.concat(
        f["rule"], F.lit("/"), F.element_at(F.create_map(*[F.lit(x) for r in rules for x in (r.name, str(r.version))]),
                                            f["rule"]))))
    # Stored, so that both sides of the join arrive by a plain shuffle and a blob with very many paths can be split.
    found = stored(spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
                   .filter((F.size("findings") > 0) & current)
                   .select("blob", F.explode(valid).alias("finding")).distinct()
                   .groupBy("blob").agg(F.array_sort(F.collect_list("finding")).alias("findings")), "blob-findings")
    return (named.select("key", "blob").join(found, "blob", "left")
            .select(F.col("key").alias(key), "blob",
                    F.coalesce("findings", F.array().cast("array<struct<rule:string,start:int,end:int>>"))
                    .alias("findings")))
