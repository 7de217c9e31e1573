"""Decontamination and its FM-index against plain searches."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import decontamination
from strata.llm.decontamination import drop_contaminated, find_contamination, removal_spans, split_words, words
from strata.llm.fm_index import FMIndex, suffix_order

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, hits string, row int"
ITEMS = "item_id long, text string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute(text, items):
    """Covered words, word count and item ids by comparing every window at every place."""
    have, covered, found = WORD.findall(lower(text)), set(), set()
    for name, item in items:
        want = WORD.findall(lower(item))
        for w in range(max(1, len(want) - 12) if want else 0):
            window = want[w:w + 13]
            for at in range(len(have) - len(window) + 1):
                if have[at:at + len(window)] == window:
                    covered.update(range(at, at + len(window)))
                    found.add(name)
    return len(have), covered, sorted(str(f) for f in found if f is not None)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    for _ in range(20):
        symbols = np.append(rng.integers(0, 4, 300), 0)
        order = suffix_order(symbols)
        assert sorted(order.tolist()) == list(range(301))
        index = FMIndex(symbols, 5)
        for length in (1, 2, 5):
            patterns = rng.integers(1, 6, (30, length))
            low, high = index.search(patterns)
            for p, a, b in zip(patterns, low, high):
                want = [i for i in range(301 - length + 1) if (symbols[i:i + length] == p).all()]
                assert sorted(index.locate(np.arange(a, b)).tolist()) == want


@pytest.mark.parametrize("shard_words", [60, 10_000_000])
@pytest.mark.parametrize("block_bytes", [300, 1_000_000])
def test_equals_brute_force(spark, monkeypatch, shard_words, block_bytes):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard_words)
    rng = random.Random(3)
    vocabulary = ["a", "b", "Été", "x1", "ÿ"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([2, 12, 13, 15, 30])))) for i in range(8)]
    items += [(7, items[0][1]), (None, items[1][1]), (90, None), (91, "?!"), (92, "lonely")]
    texts = [None, "", "?", "lonely", "Not Lonely-at all", "a " * 40, "zzz " * 500]
    for _ in range(40):
        item = rng.choice(items)[1] or ""
        pad = " ".join(rng.choices([*vocabulary, "other"], k=rng.randrange(40)))
        texts.append(f"{pad}. {item.upper() if rng.random() < .2 else item}, {pad}")
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(5, texts[5], "clash", 1)]
    found = find_contamination(spark.createDataFrame(rows, SCHEMA).repartition(3),
                               spark.createDataFrame(items, ITEMS), block_bytes=block_bytes)
    got = removal_spans(found).collect()
    assert len(got) == len(rows)
    for r in got:
        text, hits = texts[r["row"]["doc_id"]], r["hits"]
        count, covered, names = brute(text, items)
        mine = {w for s, e in zip(hits["starts"], hits["ends"]) for w in range(s, e)}
        assert (hits["n_words"], mine, hits["items"]) == (count, covered, names), text
        cut = [w for s in r["spans"] for w in WORD.findall(lower(text)[s["start"]:s["end"]])]
        assert cut == [w for i, w in enumerate(WORD.findall(lower(text))) if i in covered]


def test_clean_documents_stay_unchanged(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(1, passage, "a", 1), (2, "clean text", None, None), (3, None, None, None),
            (4, passage + " filler" * 500, "b", 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    left = drop_contaminated(docs, spark.createDataFrame([(1, passage)], ITEMS))
    assert left.schema == docs.schema
    assert sorted(map(tuple, left.collect()), key=lambda r: r[0]) == rows[1:]


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b c", "", 0)], SCHEMA), spark.createDataFrame([], ITEMS)
    assert drop_contaminated(docs, none).count() == 1
    assert find_contamination(docs.limit(0), spark.createDataFrame([(1, "a")], ITEMS)).count() == 0


def test_split_columns_equal_split_texts():
    texts = [None, "", "  ", "!?", "A b-C\n\tÉé  x9 ", "\x7f\x00q", "日本 語", " a"]
    for column in (pa.array(texts), pa.array(texts)[3:], pa.array([], pa.string()), pa.array(texts, pa.large_string())[2:]):
        assert split_words(column).to_pylist() == [words(t) for t in column.to_pylist()]
