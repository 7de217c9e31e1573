"""Groups words with their spelling variants over a reduced alphabet.

Letters are hashed to a few symbols.  Two words that are one edit apart have
reduced forms that are equal or one edit apart, so a word's partners are among
the words whose reduced form is in the one-edit neighbourhood of its own.  The
neighbourhoods are generated in full and joined with the reduced vocabulary;
the original words then decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored

RUN = r"[A-Za-zÀ-ÿ]+"
LOWER = {upper: upper + 32 for upper in range(65, 91)}
#: Symbols that letters are hashed to.
SYMBOLS = 8
#: Distinct words that a task holds at once, and symbols of reduced words that it edits at once.
HELD, PORTION = 200_000, 1 << 17
#: Odd factor of the polynomial that turns a reduced word into a 64-bit key.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bits, as a power of two, of the table that tells which keys occur. It has this size for any vocabulary.
FILTER_BITS = 26


def word_counts(documents: DataFrame, text: str = "text", shortest: int = 7) -> DataFrame:
    """How often each ``word`` of at least ``shortest`` letters occurs, with A-Z in lower case."""
    long_run = re.compile(RUN[:-1] + f"{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def portion() -> pa.RecordBatch:
            words = Counter()
            while found:
                word, times = found.popitem()
                words[word.translate(LOWER)] += times
            return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for said in batch.column("text"):
                found.update(long_run.findall(said.as_py() or ""))
                if len(found) >= HELD:
                    yield portion()
        yield portion()

    texts = documents.select(F.col(f"`{text}`").cast("string").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def reduced(word: str) -> np.ndarray:
    """The symbols, from 1, that the letters of a word are hashed to."""
    letters = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    return (letters * BASE >> np.uint64(40)) % np.uint64(SYMBOLS) + np.uint64(1)


def _powers(length: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(length, BASE))])


def keys_of(symbols: np.ndarray) -> np.ndarray:
    """The key of each row of symbols: all rows have the same length."""
    return (symbols * _powers(symbols.shape[1] - 1)[::-1]).sum(axis=1, dtype=np.uint64)


def neighbour_keys(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """The keys of all words within one edit of each row, in parts with one line per row; some come twice.

    Every key follows from those of the parts before and behind the edit.
    """
    count, length = symbols.shape
    powers, none = _powers(length + 1), np.zeros((count, 1), np.uint64)
    # before[:, i] stands for the first i symbols, behind[:, i] for those from i on.
    behind = np.concatenate([np.cumsum((symbols * powers[:length][::-1])[:, ::-1], axis=1)[:, ::-1], none], axis=1)
    before = np.concatenate([none, (behind[:, :1] - behind[:, 1:])], axis=1)
    # Parts before an edit still carry the weight of what followed them.
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    yield behind[:, :1]
    yield before[:, :-1] * inverse + behind[:, 1:]
    weights = powers[:length + 1][::-1]
    for symbol in range(1, SYMBOLS + 1):
        yield before[:, :-1] + np.uint64(symbol) * weights[1:] + behind[:, 1:]
        yield before * BASE + np.uint64(symbol) * weights + behind


def _batched(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of words of one length, a portion at a time, with their symbols."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        step = max(PORTION // int(length), 1)
        for at in range(0, len(same), step):
            some = same[at:at + step]
            yield some, reduced("".join(words[i] for i in some)).reshape(len(some), length)


def _known_keys(vocabulary: DataFrame) -> np.ndarray:
    """A table of bits in which that of every reduced word's key is set."""
    bit = F.shiftrightunsigned("key", 64 - FILTER_BITS) + 1  # Spark's bitmaps count bits from 1.
    parts = (vocabulary.groupBy(F.bitmap_bucket_number(bit).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    known = np.zeros((1 << FILTER_BITS) // 8, np.uint8).reshape(-1, 4096)
    for part, bits in parts:
        known[part - 1] = np.frombuffer(bits, np.uint8)
    return known.ravel()


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs (``word``, ``other``, ``other_n``) of words that are exactly one edit apart, in both directions.

    ``vocabulary`` has one row per ``word`` with its count ``n``.  An edit
    inserts, deletes or replaces one letter.
    """
    def key(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            words = batch.to_pylist()
            found = np.zeros(len(words), np.uint64)
            for some, symbols in _batched(words):
                found[some] = keys_of(symbols)
            yield pa.array(found.view(np.int64))

    keyed = stored(vocabulary.select("word", "n", F.arrow_udf(key, "long")("word").alias("key")), "reduced-words")
    known = keyed.sparkSession.sparkContext.broadcast(_known_keys(keyed))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, shift = known.value, np.uint64(64 - FILTER_BITS)
        for batch in batches:
            words = batch.column("word")
            for some, symbols in _batched(words.to_pylist()):
                rows, keys = [], []
                for part in neighbour_keys(symbols):
                    place = part >> shift
                    row, column = np.nonzero(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
                    rows.append(some[row])
                    keys.append(part[row, column])
                both = np.unique(np.rec.fromarrays([np.concatenate(rows), np.concatenate(keys)], names="row,key"))
                yield pa.RecordBatch.from_arrays([words.take(pa.array(both.row)), pa.array(both.key.view(np.int64))],
                                                 ["word", "key"])

    wanted = keyed.select("word").mapInArrow(neighbours, "word string, key long")
    others = keyed.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    return (wanted.join(others, "key").filter((F.col("word") != F.col("other"))
                                              & (F.levenshtein("word", "other", 1) == 1))
            .select("word", "other", "other_n"))


def spelling_variants(vocabulary: DataFrame, times: int = 10) -> DataFrame:
    """Each ``word`` with its usual ``form``, the ``root`` that forms lead to, and its numbers of occurrences.

    A word's form is the most frequent word one edit away (the first in
    code-point order among equals) if that occurs at least ``times`` as often,
    else null.  ``n_near`` counts the words one edit away; ``form_n`` is how
    often the form occurs.  ``vocabulary`` has one row per ``word`` with its
    count ``n``; an empty one has no variants.
    """
    vocabulary = stored(vocabulary, "vocabulary")
    # The least of (-n, word) is the most frequent word and the first among equals.
    near = (near_words(vocabulary).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")))
                 .alias("best")))
    usual = -F.col("best.n") >= times * F.col("n")
    found = stored(vocabulary.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n")), "forms")
    # Along forms the counts grow by a factor, so the way to the root is short; each round doubles the steps taken.
    roots = found.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        roots = stored(roots, "roots")
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        further = roots.join(beyond, "root")
        if further.isEmpty():
            break
        roots = roots.join(beyond, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                                                    "form_n")
