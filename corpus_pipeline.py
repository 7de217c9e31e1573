"""The text corpus pipeline: from raw documents to sharded training text.

Each stage reads what the one before it kept and returns the same columns; the
last adds each row's shard.  ``run`` writes every stage to the shared scratch
folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, language, mixing, sharding, simhash
from strata.llm.tables import stored, whole_rows

SHARDS = (1.0,) * 16
MAX_REPEATS = 2.0


def keep_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop null texts and texts without letters, which are in no language.

    Without labels no language can be learned; all texts with letters stay then too.
    """
    model = language.fit_languages(docs, language.load_pieces())
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = docs.select(whole_rows(docs).alias("row"), language.predicted_language(F.col("text"), model).alias("found"))
    # Only texts without letters have no score; a label may itself stand for an unknown language.
    return found.filter(F.col("found.score") > 0).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one(docs, radius=3, shingle=3)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of smaller sources, at most twice, so that large sources weigh less; none is lost."""
    return mixing.mix_sources(docs, max_repeats=MAX_REPEATS).select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard that each document's id belongs to."""
    return sharding.with_shards(docs, "doc_id", SHARDS)


STAGES = [
    ("language", keep_language),
    ("near_copies", drop_near_copies),
    ("benchmark_text", drop_benchmark_text),
    ("source_mix", mix_by_source),
    ("shards", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
