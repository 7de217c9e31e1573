"""Spelling variants: pairs against all comparisons, forms and roots, and odd words.  The words are made up."""

import random
from collections import Counter

import numpy as np
import pytest

from strata.llm.spelling import keys_of, near_words, neighbour_keys, reduced, spelling_variants, word_counts


def one_edit(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_neighbourhood_keys_are_those_of_the_edited_words():
    symbols = reduced("spelling")[None]
    word, every = list(symbols[0]), range(1, 9)
    edited = [word] + [word[:i] + word[i + 1:] for i in range(8)]
    edited += [word[:i] + [s] + word[i + 1:] for i in range(8) for s in every]
    edited += [word[:i] + [s] + word[i:] for i in range(9) for s in every]
    expected = {int(keys_of(np.array([e], np.uint64))[0]) for e in edited}
    assert {int(k) for part in neighbour_keys(symbols) for k in part.ravel()} == expected


@pytest.fixture(scope="module")
def words():
    rng = random.Random(3)
    made = {"".join(rng.choice("abé") for _ in range(rng.randrange(5, 9))) for _ in range(600)}
    return {w: rng.choice([2, 3, 30, 400, 5000]) for w in made} | {"x" * 20_000: 50, "x" * 20_001: 2}


def test_variants_equal_those_of_all_comparisons(spark, words):
    rows = spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long").repartition(5)).collect()
    near = {w: [o for o in words if abs(len(o) - len(w)) < 2 and one_edit(w, o)] for w in words}
    best = {w: min(near[w], key=lambda o: (-words[o], o)) for w in words if near[w]}
    form = {w: b for w, b in best.items() if words[b] >= 10 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    assert {tuple(r) for r in rows} == {(w, form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None)
                                        for w, n in words.items()}
    assert len({r.root for r in rows}) < len(rows) == len(words)
    assert any(form.get(f) for f in form.values())


def test_word_counts(spark):
    texts = ["Garden GARDEN gardens, gardens!", None, "", "12 été-Élégance élégance", "gardens " * 50_000, "xgardensé2gardens"]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word long")
    found = {r.word: r.n for r in word_counts(docs).collect()}
    assert found == Counter({"gardens": 50_003, "xgardensé": 1, "Élégance": 1, "élégance": 1})


def test_nothing_to_compare(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert near_words(empty).count() == spelling_variants(empty).count() == 0
