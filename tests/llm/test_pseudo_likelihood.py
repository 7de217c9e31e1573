"""Pseudo-likelihood: proper probabilities, gradients, learning and odd texts."""

import random

import numpy as np
import pytest

from strata.llm import pseudo_likelihood as pl

SCHEMA = "doc_id long, text string, mean string, n_words int"


def random_network(seed=0):
    rng = np.random.default_rng(seed)
    return pl.Network({k: rng.normal(0, 0.3, s) for k, s in pl.SHAPES.items()})


def test_chances_of_all_words_sum_to_one():
    joined = np.concatenate([[5, 9, word, pl.WORDS, 17] for word in range(pl.WORDS)]).astype(np.int16)
    assert np.exp(random_network().log_chances(joined)[::5]).sum() == pytest.approx(1, abs=1e-6)


def test_words_do_not_see_other_documents():
    documents = [np.array([1, 2, 3]), np.array([], int), np.array([4])]
    joined = pl.joined_numbers(documents)
    assert joined[joined < pl.WORDS].tolist() == [1, 2, 3, 4]
    network = random_network()
    together = network.log_chances(joined)[joined[pl.REACH:-pl.REACH] < pl.WORDS]
    apart = [network.log_chances(pl.joined_numbers([d])) for d in documents]
    assert together == pytest.approx(np.concatenate(apart))


def test_large_scores_do_not_overflow():
    network = random_network()
    network.values["high_bias"] = network.values["high_bias"] + 1000.0 * np.arange(pl.SIDE)
    assert np.isfinite(network.log_chances(np.full(5, pl.WORDS - 1, np.int16))).all()


def test_steps_follow_the_gradient(monkeypatch):
    joined = np.random.default_rng(1).integers(0, pl.WORDS + 1, 12).astype(np.int16)
    joined[5] = pl.WORDS
    real = joined[pl.REACH:-pl.REACH] < pl.WORDS
    network = random_network()
    before = {k: v.copy() for k, v in network.values.items()}
    squares = {k: np.zeros(s) for k, s in pl.SHAPES.items()}
    network.train(joined, squares)
    for name in pl.SHAPES:
        at = np.unravel_index(squares[name].argmax(), squares[name].shape)
        losses = []
        for shift in (1e-4, -1e-4):
            moved = {k: v.copy() for k, v in before.items()}
            moved[name][at] += shift
            losses.append(-pl.Network(moved).log_chances(joined)[real].mean())
        slope = (losses[0] - losses[1]) / 2e-4
        assert slope ** 2 == pytest.approx(squares[name][at], rel=1e-3), name
        assert np.sign(before[name][at] - network.values[name][at]) == np.sign(slope)


def test_training_beats_word_frequencies_and_order_counts(spark):
    rng = random.Random(0)
    follow = {f"w{i}": f"w{(7 * i + 3) % 40}" for i in range(40)}
    rows = []
    for i in range(400):
        words = [f"w{rng.randrange(40)}"]
        while len(words) < 200:
            words.append(follow[words[-1]] if rng.random() < 0.9 else f"w{rng.randrange(40)}")
        rows.append((i, " ".join(words), "clash", 0))
    shuffled = rows[0][1].split()
    rng.shuffle(shuffled)
    rows.append((1000, " ".join(shuffled), "clash", 0))
    got = {r.doc_id: r for r in pl.score_documents(spark.createDataFrame(rows, SCHEMA).repartition(2)).collect()}
    ordered = np.mean([got[i]["mean"] for i in range(400)])
    assert ordered > -np.log(40) + 0.5
    assert got[1000]["mean"] < ordered - 0.5
    assert got[0]["log_likelihood"] == pytest.approx(200 * got[0]["mean"])


def test_odd_texts(spark):
    rows = [(1, None, "", 0), (2, "", "", 0), (3, "!?", "", 0), (None, "a b", None, None), (4, "a b c " * 50_000, "", 0),
            (5, "a b c", "", 0), (5, "a b c", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = pl.score_documents(docs).collect()
    found = {r.doc_id: (r.n_words, r.log_likelihood, r["mean"]) for r in got}
    assert len(got) == len(rows)
    assert found[1] == found[2] == found[3] == (0, 0.0, None)
    assert found[4][0] == 150_000 and found[4][1] < 0 and found[None][0] == 2
    assert len({r.log_likelihood for r in got if r.doc_id == 5}) == 1
    assert pl.score_documents(docs.limit(0)).count() == 0


def test_rare_words_have_chances_of_their_own(spark):
    rng = random.Random(3)
    common, rare = [f"c{i}" for i in range(pl.OWN)], [f"r{i}" for i in range(3000)]
    texts = [" ".join(common) for _ in range(30)] + [" ".join(rng.sample(rare, len(rare))) for _ in range(20)]
    # Made up for the test: strings that occur nowhere else.
    noise = [" ".join(f"{rng.getrandbits(60):x}" for _ in range(200)) for _ in range(20)]
    texts += noise + [" ".join(rng.sample(rare, 200)) for _ in range(20)]
    rows = [(i, t, "", 0) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in pl.score_documents(spark.createDataFrame(rows, SCHEMA).repartition(2)).collect()}
    assert [got[i].n_words for i in (0, 30, 50, 70)] == [pl.OWN, 3000, 200, 200]
    assert max(got[i]["mean"] for i in range(50, 70)) < min(got[i]["mean"] for i in range(70, 90)) - 1


def test_counts_cover_every_word(spark, monkeypatch):
    monkeypatch.setattr(pl, "HELD", 100)
    texts = spark.createDataFrame([(f"both w{i} w{i} é",) for i in range(5000)] + [(None,)], "text string")
    counted = pl._word_counts(texts)
    found = {bytes(r.word).decode(): r["count"] for r in counted.collect()}
    assert found == {"both": 5000, "é": 5000} | {f"w{i}": 2 for i in range(5000)}
    own, counts = pl._numbers(counted)
    numbers = pl.Numbers(own)
    want = np.zeros(pl.WORDS, int)
    for word, count in found.items():
        want[numbers[word.encode()]] += count
    assert counts.tolist() == want.tolist()


def test_every_position_is_trained_on(spark):
    # Each document is one word, and a bias of its own moves only if that word was a target.
    rows = [(i, [pl.SIDE * i]) for i in range(pl.SIDE)]
    counts = np.ones(pl.WORDS)
    found = pl.fit_network(spark.createDataFrame(rows, "row long, numbers array<int>").coalesce(1), counts)
    moved = np.abs(found.values["pair_bias"] - pl.Network.untrained(counts).values["pair_bias"]).max(axis=1)
    assert (moved > 1e-3).all()
