"""Language identification: sums over segmentations, held-out accuracy and odd texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import queries
from strata.llm.language import FLOOR, LanguageModel, Pieces, fit_languages, fit_pieces, predicted_language

PIECES = sorted(["▁", "▁a", "▁ab", "a", "b", "ab", "ba", "é", "bab"])
SCHEMA = "doc_id long, text string, lang string, score int"


def brute(word, chances):
    """The summed probability of all segmentations, by recursion."""
    if not word:
        return 1.0
    total = sum(chances[PIECES.index(word[:n])] * brute(word[n:], chances)
                for n in range(1, len(word) + 1) if word[:n] in PIECES)
    return total + (chances[-1] * brute(word[1:], chances) if word[0] not in PIECES else 0)


def test_forward_sums_all_segmentations():
    rng = np.random.default_rng(0)
    chances = rng.random((len(PIECES) + 2, 2))
    chances[-2] = 0
    words = ["a", "abab", "zab", "é", "babé", "bbbbbb"]
    scores = LanguageModel(["x", "y"], PIECES, chances).word_scores(words)
    for i, word in enumerate(words):
        for lang in range(2):
            assert np.exp(scores[i, lang]) == pytest.approx(brute("▁" + word, chances[:, lang]))


def test_fitting_raises_the_likelihood_and_is_a_distribution():
    words, counts = ["ab", "abab", "ba"], np.array([5.0, 3.0, 1.0])
    fits = [fit_pieces(Pieces(PIECES), words, counts, rounds) for rounds in (1, 2, 6)]
    scores = [counts @ LanguageModel(["x"], PIECES, f[:, None]).word_scores(words)[:, 0] for f in fits]
    assert scores[0] < scores[1] < scores[2]
    assert fits[-1].sum() == pytest.approx(1, abs=1e-6 + len(PIECES) * FLOOR)


def test_held_out_accuracy(spark, sf):
    truth = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, sf).join(truth, "doc_id").filter("held_out and lang is not null").collect()
    right = sum(r.lang_pred == r.lang for r in rows)
    assert len(rows) > 150 and right / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    rows = [(i, f"the cat {i} sat on the mat", "en", 0) for i in range(5)]
    rows += [(10 + i, f"die katze {i} saß auf der matte", "de", 0) for i in range(5)]
    rows += [(20, None, "en", 0), (21, "12 34 !?", None, 0), (None, "der", None, None), (22, "漢字 ひらがな", None, 0),
             (25, "½ ² ① Ⅷ", None, 0), (26, "½the²cat", None, 0), (23, "the mat " * 30_000, None, 0), (24, "x" * 100_000, None, 0), (0, "the cat 0 sat on the mat", "en", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = fit_languages(docs, ["▁", "▁the", "▁der", "▁die", *"abcdefghiklmnorstuzß"])
    got = docs.withColumn("found", predicted_language(F.col("text"), model)).collect()
    found = {r.doc_id: r.found for r in got}
    assert len(got) == len(rows) and model.languages == ["de", "en"]
    assert all(found[i].lang == "en" and found[10 + i].lang == "de" for i in range(5))
    assert found[20] == found[21] == found[25] == ("und", 0.0)
    assert found[26].lang == "en"
    assert found[None].lang == "de" and found[23].lang == "en" and found[22].lang in model.languages
    assert 0 <= found[24].score <= 1


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None, 0)], SCHEMA)
    model = fit_languages(docs, PIECES)
    assert docs.select(predicted_language(F.col("text"), model).alias("p")).first().p == ("und", 0.0)
    assert docs.limit(0).select(predicted_language(F.col("text"), model)).count() == 0
