"""Document scores by masked pseudo-likelihood.

A small network sees the words on both sides of a masked position and predicts
the word there.  A document's score is the sum of the log-probabilities of all
its words.  The network knows the most frequent words one by one and the others
by classes; a word's chance within its class is its share of the class's
occurrences, from a table of all words that Spark counts.  The network is
trained in numpy by every task on its own part of the corpus; Spark averages
the parameters after each round.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.decontamination import split_words
from strata.llm.tables import stored

#: Words on each side, width of the hidden layer, and side of the square of word numbers.
REACH, WIDTH, SIDE = 2, 32, 64
WORDS = SIDE * SIDE
#: So many of the most frequent words get a number of their own; the others share the rest, their classes.
OWN = WORDS // 2
#: Distinct words that a task holds at once.
HELD = 500_000
#: Where the words around a position stand, counted from the first of them.
OFFSETS = [*range(REACH), *range(REACH + 1, 2 * REACH + 1)]
#: Rounds that share out the documents to train on, in steps of so many words.
ROUNDS, STEP, RATE = 2, 1024, 0.15
#: Words scored at once.
PORTION = 1 << 11
SHAPES = {"embed": (WORDS + 1, WIDTH), "place": (2 * REACH, WIDTH), "high": (WIDTH, SIDE), "low": (WIDTH, SIDE),
          "high_bias": (SIDE,), "pair_bias": (SIDE, SIDE)}


class Numbers(dict):
    """The number of each word: its own, or that of its class, remembered for the words seen lately."""

    def __init__(self, own: list[bytes]):
        self.own = own
        super().__init__(zip(own, range(OWN)))

    def __missing__(self, word: bytes) -> int:
        if len(self) >= HELD:
            self.clear()
            self.update(zip(self.own, range(OWN)))
        found = self[word] = OWN + zlib.crc32(word) % (WORDS - OWN)
        return found


def _exponentials(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The exponentials of each row, in place, and their sums; rows are shifted only if they could overflow."""
    if max(scores.max(), -scores.min()) > 80:
        scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    return scores, scores @ np.ones(scores.shape[1], scores.dtype)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores, total = _exponentials(scores)
    scores /= total[:, None]
    return scores


class Network:
    """Predicts a word's number, ``SIDE * high + low``, from the numbers around it.

    The chance of a word is that of its ``high`` part times that of its
    ``low`` part given the first, so all words' chances sum to 1.
    """

    def __init__(self, values: dict[str, np.ndarray]):
        self.values = values

    @classmethod
    def untrained(cls, counts: np.ndarray, seed: int = 0) -> Network:
        """A network that predicts each word by its frequency."""
        share = np.log((counts + 0.5) / (counts + 0.5).sum()).reshape(SIDE, SIDE)
        high = np.log(np.exp(share).sum(axis=1))
        rng, values = np.random.default_rng(seed), {k: np.zeros(s, np.float32) for k, s in SHAPES.items()}
        for name in ("embed", "high", "low"):
            values[name] = rng.normal(0, 0.1, SHAPES[name]).astype(np.float32)
        values["high"] *= 0
        values["low"] *= 0
        return cls(values | {"place": np.ones(SHAPES["place"], np.float32), "high_bias": high.astype(np.float32),
                             "pair_bias": (share - high[:, None]).astype(np.float32)})

    def flat(self) -> np.ndarray:
        return np.concatenate([self.values[k].ravel() for k in SHAPES])

    @classmethod
    def from_flat(cls, flat: np.ndarray) -> Network:
        cuts = np.cumsum([int(np.prod(s)) for s in SHAPES.values()])[:-1]
        return cls({k: part.reshape(s).astype(np.float32) for (k, s), part in zip(SHAPES.items(), np.split(flat, cuts))})

    def _predict(self, joined: np.ndarray) -> tuple[np.ndarray, ...]:
        """Scores of each number's two parts, from the numbers around it, for all but the outermost ``REACH``.

        Each number's embedding is fetched once and shifted to its neighbours.
        """
        v, count = self.values, len(joined) - 2 * REACH
        known = v["embed"].take(joined, axis=0)
        hidden, one = known[:count] * v["place"][0], np.empty_like(known[:count])
        for k, at in enumerate(OFFSETS[1:], 1):
            hidden += np.multiply(known[at:at + count], v["place"][k], out=one)
        np.tanh(hidden, out=hidden)
        high, low = np.divmod(np.where(joined < WORDS, joined, 0)[REACH:REACH + count], SIDE)
        first, second = hidden @ v["high"], hidden @ v["low"]
        first += v["high_bias"]
        second += v["pair_bias"].take(high, axis=0)
        return known, hidden, high, low, first, second

    def log_chances(self, joined: np.ndarray) -> np.ndarray:
        """The log-probability of each number given those around it, for all but the outermost ``REACH``."""
        count = len(joined) - 2 * REACH
        found = np.empty(count)
        for at in range(0, count, PORTION):
            *_, high, low, first, second = self._predict(joined[at:at + PORTION + 2 * REACH])
            rows = np.arange(len(high))
            chance = 1.0
            for scores, wanted in ((first, high), (second, low)):
                scores, total = _exponentials(scores)
                chance = chance * (scores[rows, wanted] / total).astype(np.float64)
            found[at:at + PORTION] = np.log(chance)
        return found

    def train(self, joined: np.ndarray, squares: dict[str, np.ndarray]) -> None:
        """One step of gradient descent; ``squares`` keeps the squared gradients that scale each parameter's step."""
        v = self.values
        known, hidden, high, low, first, second = self._predict(joined)
        rows, edges = np.arange(len(high)), np.flatnonzero(joined[REACH:len(joined) - REACH] == WORDS)
        count = len(high) - len(edges)
        if not count:
            return
        first, second = _softmax(first), _softmax(second)
        is_high = np.zeros_like(first)
        is_high[rows, high] = 1
        first -= is_high
        second[rows, low] -= 1
        first[edges] = 0
        second[edges] = 0
        back = (first @ v["high"].T + second @ v["low"].T) * (1 - hidden ** 2)
        steps = {"high": hidden.T @ first, "low": hidden.T @ second, "high_bias": first.sum(axis=0),
                 "pair_bias": is_high.T @ second,
                 "place": np.stack([np.einsum("ij,ij->j", back, known[at:at + len(back)]) for at in OFFSETS])}
        moves, one = np.zeros_like(known), np.empty_like(back)
        for k, at in enumerate(OFFSETS):
            moves[at:at + len(back)] += np.multiply(back, v["place"][k], out=one)
        order = np.argsort(joined, kind="stable")
        ordered = joined.take(order)
        starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        numbers, moves = ordered[starts], np.add.reduceat(moves.take(order, axis=0), starts) / count
        for name, step in steps.items():
            step /= count
            squares[name] += step ** 2
            v[name] -= RATE * step / np.sqrt(squares[name] + 1e-6)
        square = squares["embed"].take(numbers, axis=0) + moves ** 2
        squares["embed"][numbers] = square
        v["embed"][numbers] -= RATE * moves / np.sqrt(square + 1e-6)


def joined_numbers(documents: list[np.ndarray]) -> np.ndarray:
    """The numbers of all documents in one array, with ``WORDS`` ``REACH`` times before, between and behind them."""
    edge = np.full(REACH, WORDS, np.int16)
    return np.concatenate([part for d in documents for part in (edge, d.astype(np.int16))] + [edge])


def _word_counts(texts: DataFrame) -> DataFrame:
    """How often each ``word`` occurs in the whole corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(pc.value_counts(split_words(batch.column("text")).flatten()).flatten(),
                                             ["word", "count"])

    return stored(texts.select("text").mapInArrow(count, "word binary, count long")
                  .groupBy("word").agg(F.sum("count").alias("count")), "word-counts")


def _numbers(counted: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """The words with a number of their own, and how often each number occurs in the whole corpus."""
    top = counted.orderBy(F.desc("count"), "word").limit(OWN).collect()
    own, counts = [bytes(r["word"]) for r in top], np.zeros(WORDS, np.int64)
    # One line per class.
    for number, count in counted.groupBy(F.crc32("word") % (WORDS - OWN)).agg(F.sum("count")).collect():
        counts[OWN + number] = count
    for number, (word, row) in enumerate(zip(own, top)):
        counts[number] = row["count"]
        counts[OWN + zlib.crc32(word) % (WORDS - OWN)] -= row["count"]
    return own, counts


def _encoded(texts: DataFrame, own: list[bytes]) -> DataFrame:
    """Each document's words as ``numbers``, and those known only by their class as ``rare``."""
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        number = Numbers(own).__getitem__
        for batch in batches:
            texts = split_words(batch)
            for at in range(0, len(texts), 1000):
                some = texts.slice(at, 1000)
                found, ends = some.flatten(), some.offsets.to_numpy() - some.offsets[0].as_py()
                # Each distinct word is looked up once.
                coded = found.dictionary_encode()
                numbers = np.fromiter(map(number, coded.dictionary.to_numpy(zero_copy_only=False)), np.int32, len(coded.dictionary))
                numbers = numbers.take(coded.indices.to_numpy())
                rare = numbers >= OWN
                rare_ends = np.append(0, np.cumsum(rare, dtype=np.int32))[ends]
                yield pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(numbers)),
                     pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), found.filter(pa.array(rare)))], ["numbers", "rare"])

    coded = F.arrow_udf(encode, "struct<numbers:array<int>,rare:array<binary>>")
    return stored(texts.withColumn("row", F.monotonically_increasing_id()).withColumn("coded", coded("text"))
                  .select("doc_id", "row", "coded.*"), "word-numbers")


def fit_network(encoded: DataFrame, counts: np.ndarray) -> Network:
    """Train once on every position of all documents, averaging the tasks' networks after each round."""
    network = Network.untrained(counts)
    for round_number in range(ROUNDS):
        start = network.flat()

        def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, seen = Network.from_flat(start), 0
            squares = {k: np.zeros(s, np.float32) for k, s in SHAPES.items()}
            rng = np.random.default_rng([round_number, TaskContext.get().partitionId()])
            for batch in batches:
                numbers = batch["numbers"].tolist()
                for at in range(0, len(numbers), 1000):
                    part = numbers[at:at + 1000]
                    joined = joined_numbers([part[i] for i in rng.permutation(len(part))])
                    for step in range(0, len(joined) - 2 * REACH, STEP):
                        own.train(joined[step:step + STEP + 2 * REACH], squares)
                    seen += sum(map(len, part))
            if seen:
                yield pd.DataFrame({"weight": [float(seen)], "value": [own.flat()]})

        mine = F.pmod(F.xxhash64("row"), F.lit(ROUNDS)) == round_number
        tasks = encoded.filter(mine).select("numbers").mapInPandas(train, "weight double, value array<float>")
        # One line per parameter.
        mean = (tasks.select("weight", F.posexplode("value").alias("at", "value")).groupBy("at")
                .agg((F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("value")).toPandas())
        if len(mean):
            network = Network.from_flat(mean.sort_values("at")["value"].to_numpy())
    return network


def score_documents(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``n_words``, summed ``log_likelihood`` and ``mean`` per word.

    The network is trained on the same documents.  Word counts cover all of
    them.  A null text or one without words has likelihood 0 and a null mean.
    Repeated rows are scored alike.  An empty table has no scores.
    """
    texts = documents.select(F.col(f"`{key}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    counted = _word_counts(texts)
    own, counts = _numbers(counted)
    encoded = _encoded(texts, own)
    network = fit_network(encoded, counts)
    # A word's share of its class is its own count, which is joined below, by that of the class.
    classes = np.log(np.maximum(counts, 1))
    classes[:OWN] = 0

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for at in range(0, len(batch), 1000):
                numbers = batch.slice(at, 1000)
                lengths = np.diff(numbers.offsets.to_numpy())
                joined = joined_numbers(np.split(numbers.flatten().to_numpy(), np.cumsum(lengths)[:-1]))
                words_at = np.flatnonzero(joined < WORDS)
                chances = network.log_chances(joined)[words_at - REACH] - classes[joined[words_at]]
                ends = np.concatenate([[0], np.cumsum(chances)])[np.concatenate([[0], np.cumsum(lengths)])]
                found.append(np.diff(ends))
            yield pa.array(np.concatenate(found) if found else [], pa.float64())

    # Words that occur once add log(1) = 0.
    rare = (encoded.select("row", F.explode("rare").alias("word")).join(counted.filter(F.col("count") > 1), "word")
            .groupBy("row").agg(F.sum(F.log("count")).alias("rare")))
    scored = encoded.select("doc_id", "row", F.size("numbers").cast("long").alias("n_words"),
                            F.arrow_udf(score, "double")("numbers").alias("likelihood"))
    return (scored.join(rare, "row", "left")
            .select("doc_id", "n_words", (F.col("likelihood") + F.coalesce("rare", F.lit(0.0))).alias("log_likelihood"))
            .withColumn("mean", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))))
