"""The corpus pipeline stage by stage on documents that the test makes up."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(5)
    english = "the cat sat on a mat with their friend and then went over to town for some bread".split()
    german = "der hund und die katze sitzen auf einer matte vor dem haus mit ihren freunden".split()

    def prose(words, n=80):
        return " ".join(rng.choices(words, k=n))

    rows = [(i, prose(german if i % 3 == 0 else english), "de" if i % 3 == 0 else "en", f"s{i % 4 and 1}", 0, "x")
            for i in range(200)]
    passage = " ".join(f"bench{i}" for i in range(20))
    rows += [(300, rows[7][1], "en", "s1", 0, "x"), (301, f"{passage} {prose(english, 20)}", "en", "s1", 0, "x"),
             (302, "12345 !!", None, None, 0, None), (303, None, None, None, None, None)]
    path = tmp_path_factory.mktemp("pipeline")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_decisions_take_effect_and_clean_documents_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    schema = docs.schema
    gone = [{302, 303}, {300}, {301}, set()]
    for (name, stage), lost in zip(corpus_pipeline.STAGES, gone):
        before = {r.doc_id for r in docs.collect()}
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.schema == schema
        assert before - {r.doc_id for r in docs.collect()} == lost, name
    uses = Counter(r.doc_id for r in docs.collect())
    assert set(uses) == set(range(200)) and set(uses.values()) <= {1, 2}


def test_run(spark, folder):
    got = corpus_pipeline.run(spark, folder)
    assert got.columns[-1] == "shard" and {r.doc_id for r in got.collect()} == set(range(200))


def test_documents_without_any_label_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_language(spark, docs, folder)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {*range(200), 300, 301}


def test_a_label_for_unknown_languages_is_one_like_others(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.regexp_replace("lang", "de", "und"))
    kept = corpus_pipeline.keep_language(spark, docs, folder)
    assert {r.doc_id for r in kept.collect()} == {*range(200), 300, 301}
