"""Named queries over a folder of text, vector and page tables.

Each takes (spark, folder), reads the folder's tables through Spark, runs one
operator over the whole table and returns its result as compact columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    blob_ledger, decontamination, language, mixing, neighbours, personal_data, pseudo_likelihood, sharding, simhash, toxicity, warc)
from strata.session import scratch_path

SHARDS = (1.0,) * 16
MAX_REPEATS = 2.0


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _joined(spans: Column) -> Column:
    """Spans (kind, start, end) as ``kind:start:end`` joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: words covered, items found and whether to drop it."""
    found = decontamination.removal_spans(decontamination.find_contamination(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark")))
    return found.select(
        "row.doc_id", "hits.n_words", decontamination.covered_words().alias("n_hit"),
        F.size("hits.items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "hits.items"), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"), "spans")


def likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well a network trained on all documents predicts each document's words from both sides."""
    return pseudo_likelihood.score_documents(_table(spark, folder, "documents"))


def _held_out() -> Column:
    """A fifth of the documents, chosen by a checksum of their ids, from which no model learns."""
    return F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labelled ones."""
    documents = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity(documents.filter(~_held_out()), _table(spark, folder, "labels"))
    scored = documents.select("doc_id", _held_out().alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents, held_out = _table(spark, folder, "documents"), _held_out()
    model = language.fit_languages(documents.filter(~held_out), language.load_pieces())
    found = documents.select("doc_id", held_out.alias("held_out"),
                             language.predicted_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, digest and positions of the matches.

    The scan starts a new ledger.  A standing job would pass one ledger folder
    to ``blob_ledger.scan_versions`` and scan only what is new.
    """
    found = blob_ledger.scan_versions(_table(spark, folder, "documents"), scratch_path(spark, "blob-ledger"),
                                      key="doc_id", content="text")
    kinds = [r.name for r in blob_ledger.RULES]
    base = [r.name for r in blob_ledger.BASE_RULES]
    spans = F.array_sort(F.transform("findings", lambda f: F.struct(
        f["start"].alias("start"), F.array_position(F.array(*map(F.lit, kinds)), f["rule"]).alias("order"),
        f["end"].alias("end"), f["rule"].alias("kind"))))
    found = found.select("doc_id", "blob", spans.alias("found"))
    own = F.filter("found", lambda s: s["kind"].isin(base))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, base), F.sha2(_joined(own), 256).alias("base_sha256"),
                        _joined(F.col("found")).alias("spans"), "blob")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents mixed by source: flattened weights, no source more than twice as often as it comes.

    One row per use of a document, with its epoch and the turn of its block.
    """
    mixed = mixing.mix_sources(_table(spark, folder, "documents"), max_repeats=MAX_REPEATS, keep=["doc_id"])
    return mixed.select("row.doc_id", "source", "weight", "repeats", "epoch", "turn")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), radius=3, shingle=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, digest, positions and scores of the matches."""
    kinds, base = personal_data.KINDS, personal_data.KINDS[:4]
    found = _table(spark, folder, "documents").select(
        "doc_id", personal_data.personal_data(F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    own = F.filter("found", lambda s: s["kind"].isin(*base))
    return found.select("doc_id", *map(count, base), F.sha2(_joined(own), 256).alias("base_sha256"),
                        _joined(F.col("found")).alias("spans"), *map(count, kinds[4:]),
                        F.transform("found", lambda s: s["score"]).alias("scores"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id, by inner product."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into WARC files, read these back and list the records."""
    path = scratch_path(spark, "archive")
    warc.write_archive(_table(spark, folder, "pages"), path)
    records = warc.read_archive(spark, path, payloads=False).filter(F.col("problem").isNull())

    def page(name: str) -> Column:
        return F.nullif(F.regexp_extract(name, r"^<urn:page:(-?\d*)>$", 1), F.lit("")).cast("long")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, and its shard if one more were added."""
    return sharding.shard_manifest(_table(spark, folder, "documents"), SHARDS)
