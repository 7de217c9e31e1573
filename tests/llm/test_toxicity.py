"""Toxicity scores: gradients, held-out accuracy, long texts and odd rows.  The insults are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import queries
from strata.llm import toxicity as tox


def test_strongest_response_of_each_filter():
    network = tox.Network.untrained()
    text = tox.encode("one two three four", tox.Hashes())
    known, found = network.respond(tox.join_texts([text])[0])
    start = tox.FILTERS  # The first filter of two words.
    by_hand = [known[i] @ network.filters[1][:, 0] + known[i + 1] @ network.filters[2][:, 0] for i in range(4)]
    assert found[:4, start] == pytest.approx(by_hand, abs=1e-5)


def test_each_distinct_word_is_hashed_once():
    class Counted(tox.Hashes):
        asked = 0

        def __getitem__(self, word):
            self.asked += 1
            return super().__getitem__(word)

    hashes = Counted()
    found = tox.encode("one two One two " * 50, hashes)
    assert hashes.asked == 2 and len(found) == 200 and (found[::2] == found[0]).all() and (found[1::2] == found[1]).all()


def test_long_text_equals_its_parts(monkeypatch):
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, tox.BUCKETS, (n, 2)) for n in (1, 5, 700, 64, 65)]
    model = tox.ToxicityModel(tox.Network.untrained(), rng.random((tox.BUCKETS + 1, 3)).astype(np.float32), np.zeros(3))
    whole = model.measure(texts)
    monkeypatch.setattr(tox, "PORTION", 64)
    parts = model.measure(texts)
    assert parts[0] == pytest.approx(whole[0], abs=1e-4)


def test_held_out_accuracy(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.toxicity_scores(spark, folder).join(labels, "doc_id").filter("held_out").collect()
    toxic, clean = [r for r in rows if r.toxic == 1], [r for r in rows if r.toxic == 0]
    assert sum(r.predicted for r in toxic) / len(toxic) > 0.8
    assert sum(r.predicted for r in clean) / len(clean) < 0.03
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_odd_rows(spark):
    rows = [(i, f"what a lovely day number {i}", "en", 9) for i in range(40)]
    rows += [(100 + i, f"you are a blorfel number {i}", "en", 9) for i in range(40)]
    rows += [(200, None, None, 9), (201, "", "en", 9), (None, "blorfel", None, 9), (0, rows[0][1], "en", 9),
             (202, "lovely day " * 100_000 + "blorfel", None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    labels = spark.createDataFrame([(i, int(i >= 100)) for i in [*range(40), *range(100, 140)]] + [(201, None), (202, 7), (None, 1)],
                                   "doc_id long, toxic int")
    model = tox.fit_toxicity(docs, labels)
    found = docs.withColumn("found", tox.toxicity(F.col("text"), model)).collect()
    score = {r.doc_id: r.found for r in found}
    assert len(found) == len(rows)
    assert all(score[i] < 0.5 <= score[100 + i] for i in range(40))
    assert score[None] >= 0.5 and score[202] >= 0.5 and score[200] == score[201] < 0.5


def test_every_labelled_row_counts(spark, monkeypatch):
    """Each insult stands in one text only, so a row left out leaves its word unknown."""
    monkeypatch.setattr(tox, "PART_ROWS", 500)
    rows = [(i, f"a lovely day {i}" if i % 2 else f"you blorfel{i}", "en") for i in range(4000)]
    rows.append((4000, "lovely day " * 60_000 + "snarzel", "en"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(4001)], "doc_id long, toxic int")
    model, hashes = tox.fit_toxicity(docs, labels), tox.Hashes()
    known = [model.common[tox.encode(word, hashes)[0, 0], 0] for word in [f"blorfel{i}" for i in range(0, 4000, 2)] + ["snarzel"]]
    assert min(known) > model.common.min()


def test_long_text_teaches_by_its_strongest_places():
    rng = np.random.default_rng(1)
    text, network = rng.integers(0, tox.BUCKETS, (3 * tox.LONG + 5, 2)), tox.Network.untrained()
    short = tox._teaching(network, text)
    assert len(short) < tox.LONG
    assert (network.respond(short)[1].max(axis=0) >= network.respond(text)[1].max(axis=0) - 1e-5).all()


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = tox.fit_toxicity(docs, labels)
    assert model is None and docs.select(tox.toxicity(F.col("text"), model).alias("s")).first().s == 0.0
