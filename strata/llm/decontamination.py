"""Benchmark decontamination with an FM-index per shard of training text.

Each task indexes the documents of its shard and searches it for every window
of the benchmark's items.  Occurrences become word spans, which are merged per
document into the spans to remove.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.fm_index import FMIndex
from strata.llm.tables import stored, whole_rows

WINDOW = 13
#: Words of text that one index covers, and bytes of benchmark text searched for at once.
SHARD_WORDS = 2_000_000
BLOCK_BYTES = 1_000_000
#: Words are runs of digits, letters and characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
HITS = "struct<n_words:long,starts:array<int>,ends:array<int>,items:array<string>>"


def words(text: str | None) -> list[bytes]:
    """The words of a text, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def split_words(texts: pa.Array) -> pa.ListArray:
    """The ``words`` of every text of a column, found without a Python object for each."""
    texts = texts.fill_null("")
    _, ends, data = texts.buffers()
    plain = pa.py_buffer(data.to_pybytes().translate(WORD_BYTES) if data else b"")
    plain = pc.ascii_trim_whitespace(pa.Array.from_buffers(texts.type, len(texts), [None, ends, plain], offset=texts.offset))
    # An empty text would be split into one empty word.
    found = pc.ascii_split_whitespace(pc.if_else(pc.equal(plain, ""), None, plain))
    lengths = pc.list_value_length(found).fill_null(0).to_numpy(zero_copy_only=False)
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), found.flatten().cast(pa.binary()))


class Vocabulary(dict):
    """Numbers for the benchmark's words; any other word is 0."""

    def __missing__(self, word: bytes) -> int:
        return 0


class Windows:
    """The distinct windows of a block of items, grouped by length, with the items each comes from."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.vocabulary, self.names = Vocabulary(), [name for name, _ in items]
        found: dict[tuple[int, ...], set[int]] = {}
        for i, (_, text) in enumerate(items):
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)]
            for at in range(max(1, len(numbers) - window + 1) if numbers else 0):
                found.setdefault(tuple(numbers[at:at + window]), set()).add(i)
        self.by_length = []
        for length in sorted({len(w) for w in found}):
            same = [w for w in found if len(w) == length]
            self.by_length.append((length, np.array(same), [sorted(found[w]) for w in same]))
        self.shortest = min((length for length, _, _ in self.by_length), default=0)


@lru_cache(maxsize=2)
def _windows(block: Broadcast) -> Windows:
    return Windows(block.value)


def _candidate_runs(symbols: np.ndarray, shortest: int) -> np.ndarray:
    """Which words lie in a run of benchmark words long enough to hold a window.

    A word the benchmark lacks can't be part of an occurrence, so the index
    needs only these runs.
    """
    known = np.concatenate([[False], symbols > 0, [False]])
    edges = np.flatnonzero(known[1:] != known[:-1])
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= shortest
    change = np.zeros(len(symbols) + 1, np.int64)
    change[starts[long]] += 1
    change[ends[long]] -= 1
    return np.cumsum(change[:-1]) > 0


def find_windows(texts: list[list[int]] | list[array], windows: Windows) -> list[tuple[np.ndarray, np.ndarray, list]]:
    """Merged word spans (starts, ends) and found items for each document of a shard."""
    lengths = np.array([len(t) for t in texts], np.int64)
    # A 0 after each document keeps runs from crossing into the next one.
    symbols = np.fromiter(chain.from_iterable(chain(t, (0,)) for t in texts), np.int64, int(lengths.sum()) + len(texts))
    offsets = np.cumsum(lengths + 1) - lengths - 1
    hits = np.zeros(len(symbols) + 1, np.int64)
    items: list[set] = [set() for _ in texts]
    kept = np.flatnonzero(_candidate_runs(symbols, windows.shortest)) if windows.shortest else np.empty(0, np.int64)
    if kept.size:
        gaps = np.flatnonzero(np.diff(kept) > 1) + 1
        indexed = np.append(np.insert(symbols[kept], gaps, 0), 0)
        origin = np.append(np.insert(kept, gaps, 0), 0)
        index = FMIndex(indexed, len(windows.vocabulary))
        for length, patterns, owners in windows.by_length:
            low, high = index.search(patterns)
            counts = high - low
            if not counts.any():
                continue
            which = np.repeat(np.arange(len(patterns)), counts)
            rows = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
            at = origin[index.locate(rows)]
            np.add.at(hits, at, 1)
            np.add.at(hits, at + length, -1)
            document = np.searchsorted(offsets, at, side="right") - 1
            for d, w in np.unique(np.column_stack([document, which]), axis=0).tolist():
                items[d].update(owners[w])
    covered = np.concatenate([[False], np.cumsum(hits[:-1]) > 0, [False]])
    edges = np.flatnonzero(covered[1:] != covered[:-1])
    starts, ends = edges[::2], edges[1::2]
    homes = np.searchsorted(offsets, starts, side="right") - 1
    cuts = np.searchsorted(homes, np.arange(len(texts) + 1))
    return [(starts[a:b] - o, ends[a:b] - o, sorted({windows.names[i] for i in found if windows.names[i] is not None}))
            for a, b, o, found in zip(cuts[:-1], cuts[1:], offsets, items)]


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans as one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _search(block: Broadcast):
    """A column function: texts and hits of earlier blocks to hits with this block's added."""
    @F.arrow_udf(HITS)
    def column(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        windows = _windows(block)
        number = windows.vocabulary.__getitem__

        def solve(texts, earlier):
            rows = []
            for text, (starts, ends, items), before in zip(texts, find_windows(texts, windows), earlier):
                spans = list(zip(starts.tolist(), ends.tolist()))
                if before:
                    spans = _merge(spans + list(zip(before["starts"], before["ends"])))
                    items = sorted({*items, *before["items"]})
                rows.append({"n_words": len(text), "starts": [s for s, _ in spans], "ends": [e for _, e in spans],
                             "items": items})
            return pa.array(rows, pa.struct([("n_words", pa.int64()), ("starts", pa.list_(pa.int32())),
                                             ("ends", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))]))

        texts, earlier, size = [], [], 0
        for batch, before in batches:
            for text, hits in zip(batch, before):
                texts.append(array("q", map(number, words(text.as_py()))))
                earlier.append(hits.as_py())
                size += len(texts[-1])
                if size >= SHARD_WORDS:
                    yield solve(texts, earlier)
                    texts, earlier, size = [], [], 0
        if texts:
            yield solve(texts, earlier)
    return column


def _character_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Word spans as character spans, end exclusive."""
    rows = []
    for text, first, last in zip(texts, starts.to_pylist(), ends.to_pylist()):
        at = [m.span() for m in WORD.finditer(text.as_py() or "")] if first else []
        rows.append([{"start": at[s][0], "end": at[e - 1][1]} for s, e in zip(first or [], last or [])])
    return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def _blocks(benchmark: DataFrame, item: str, text: str, block_bytes: int) -> Iterator[list[tuple]]:
    """The items in blocks of a bounded size."""
    named = stored(benchmark.select(F.col(f"`{item}`").cast("string").alias("item"),
                                    F.col(f"`{text}`").cast("string").alias("text")).distinct(), "benchmark-items")
    size = named.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    count = int(size // block_bytes) + 1
    for i in range(count):
        yield [tuple(r) for r in named.filter(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == i).collect()]


def find_contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                       item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each document as the struct ``row`` beside its benchmark ``hits``.

    A window is 13 consecutive words of an item, or all words of a shorter
    one.  ``hits`` has ``n_words``, the merged word spans ``starts`` and
    ``ends`` (end exclusive) that some window covers, and the sorted ids of
    the ``items`` found.  Null texts have no words.  Items without words find
    nothing; items without an id mark words but are not listed.  An empty
    benchmark leaves all documents clean.  Benchmarks beyond ``block_bytes``
    are searched for block by block, each with its own pass over the texts.
    """
    context = documents.sparkSession.sparkContext
    found = documents.select(whole_rows(documents).alias("row"), F.col(f"`{text}`").cast("string").alias("content"),
                             F.lit(None).cast(HITS).alias("hits"))
    for block in _blocks(benchmark, item, item_text, block_bytes):
        found = found.withColumn("hits", _search(context.broadcast(block))("content", "hits"))
    return found


def covered_words(hits: str = "hits"):
    """How many words the spans of ``hits`` cover."""
    return F.aggregate(F.zip_with(f"{hits}.starts", f"{hits}.ends", lambda s, e: e - s),
                       F.lit(0).cast("bigint"), lambda total, n: total + n)


def is_contaminated(hits: str = "hits", share: int = 20):
    """Whether at least one word in ``share`` is covered."""
    covered = covered_words(hits)
    return (covered > 0) & (covered * share >= F.col(f"{hits}.n_words"))


def removal_spans(found: DataFrame) -> DataFrame:
    """Add ``spans``: the characters to cut from each text to free it of the benchmark."""
    spans = F.arrow_udf(_character_spans, "array<struct<start:int,end:int>>")
    return found.withColumn("spans", spans("content", "hits.starts", "hits.ends"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    return find_contamination(documents, benchmark, text).filter(~is_contaminated()).select("row.*")
