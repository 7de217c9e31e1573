"""Toxicity of texts by a convolutional network over hashed words.

Every word has an embedding found by two hashes.  Filters of several widths
slide over the text, the strongest response of each filter counts, and these
responses give the score.  All labelled rows count: they are dealt into parts,
a network is trained on each from the same start, and what the parts have
learned is averaged.  A threshold per language, calibrated on rows left out of
training, is moved to a score of one half.  At scoring time the language is
guessed from the text's own words.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.decontamination import split_words
from strata.session import staged

#: Entries of each of the two hash tables, numbers per entry, filters per width and the widths.
BUCKETS, HALF, FILTERS, WIDTHS = 1 << 16, 8, 16, (1, 2, 3)
#: Labelled rows and bytes of hashed words that one task learns from; more rows make more tasks.
PART_ROWS, PART_BYTES = 10_000, 1 << 26
#: Words of a text beyond which training looks only at the places that can teach a filter.
LONG = 1 << 13
#: A row in so many is left out of training to calibrate the thresholds.
CALIBRATION = 5
#: Logits are counted in so many bins for each whole number, up to this size.
BINS, HIGHEST = 100, 40
#: Numbers of an array that are added up together.
BLOCK = 1 << 15
BLOCKS = "name string, block int, numbers binary"
EPOCHS, STEP, RATE = 3, 32, 0.05
#: Share of the words hidden at each step, so that a text's other words learn too.
HIDDEN = 0.3
#: Distinct words that a task remembers, and words it scores at once.
HELD, PORTION = 500_000, 1 << 16
#: Words whose responses fit into a processor's cache.
CACHED = 1 << 10
OFFSETS = [(width, at) for width in WIDTHS for at in range(width)]


class Hashes(dict):
    """Both hashes of each word, remembered for the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= HELD:
            self.clear()
        found = self[word] = zlib.crc32(word) % BUCKETS + (zlib.crc32(word, 1) % BUCKETS << 32)
        return found


def encode_all(texts: pa.ListArray, hashes: Hashes) -> list[np.ndarray]:
    """The two hashes of every word of each split text, one line per word; a text without words has one line for none."""
    # Each distinct word is looked up once.
    coded = texts.flatten().dictionary_encode()
    both = np.fromiter(map(hashes.__getitem__, coded.dictionary.to_numpy(zero_copy_only=False)), np.int64, len(coded.dictionary))
    both = np.stack([both & 0xFFFFFFFF, both >> 32], axis=1).take(coded.indices.to_numpy(), axis=0)
    ends = texts.offsets.to_numpy() - texts.offsets[0].as_py()
    return [both[a:b] if a < b else np.full((1, 2), BUCKETS, np.int64) for a, b in zip(ends[:-1], ends[1:])]


def encode(text: str | None, hashes: Hashes) -> np.ndarray:
    """The hashes of a single text's words."""
    return encode_all(split_words(pa.array([text], pa.string())), hashes)[0]


@dataclass
class Network:
    """Embeddings, filters and output weights; the last embedding stands for no word and stays zero."""

    embed: np.ndarray
    filters: np.ndarray
    out: np.ndarray

    @classmethod
    def untrained(cls, seed: int = 0) -> Network:
        rng = np.random.default_rng(seed)
        embed = rng.normal(0, 0.1, (2, BUCKETS + 1, HALF)).astype(np.float32)
        embed[:, BUCKETS] = 0
        return cls(embed, rng.normal(0, 0.3, (len(OFFSETS), 2 * HALF, FILTERS)).astype(np.float32),
                   np.full(len(WIDTHS) * FILTERS + 1, 0.1, np.float32))

    @classmethod
    def informed(cls, every: np.ndarray, bad: np.ndarray, share: float) -> Network:
        """A network whose first numbers say how much more often an entry occurs in toxic texts than chance would have it.

        ``every`` and ``bad`` count the texts and toxic texts with each entry, ``share`` of all texts is toxic.
        The filters for single words start out reading these numbers.
        """
        network, expected = cls.untrained(), every * share
        network.embed[:, :BUCKETS, 0] = ((bad - expected) / np.sqrt(expected + 3))[:, :BUCKETS] / 4
        network.filters[0, [0, HALF]] = 0.5
        return network

    def respond(self, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's embedding, and each filter's response where it starts at that word."""
        known = np.concatenate([self.embed[i].take(joined[:, i], axis=0) for i in range(2)], axis=1)
        found = np.empty((len(joined), len(WIDTHS) * FILTERS), np.float32)
        # What each filter makes of the word so many places on; wider filters stand behind narrower ones.
        ahead = [np.concatenate([self.filters[OFFSETS.index((w, at))] for w in WIDTHS if w > at], axis=1)
                 for at in range(max(WIDTHS))]
        for start in range(0, len(joined), CACHED):
            part = found[start:start + CACHED]
            np.matmul(known[start:start + CACHED], ahead[0], out=part)
            for at, filters in enumerate(ahead[1:], 1):
                some = known[start + at:start + at + CACHED] @ filters
                part[:len(some), -filters.shape[1]:] += some
        return known, found

    def logits(self, strongest: np.ndarray) -> np.ndarray:
        return np.maximum(strongest, 0) @ self.out[:-1] + self.out[-1]

    def train(self, texts: list[np.ndarray], toxic: np.ndarray, squares: dict[str, np.ndarray],
              rng: np.random.Generator) -> None:
        """One step of gradient descent; only the strongest place of each filter in a text learns."""
        joined, starts = join_texts(texts)
        joined[rng.random(len(joined)) < HIDDEN] = BUCKETS
        known, found = self.respond(joined)
        places = np.stack([at + found[at:at + len(t)].argmax(axis=0) for at, t in zip(starts, texts)])
        strongest = found[places, np.arange(found.shape[1])]
        miss = (1 / (1 + np.exp(-self.logits(strongest))) - toxic) / len(texts)
        steps = {"out": np.append(miss @ np.maximum(strongest, 0), miss.sum()), "filters": np.zeros_like(self.filters)}
        back = miss[:, None] * self.out[:-1] * (strongest > 0)
        rows, moves = [], []
        for i, (width, at) in enumerate(OFFSETS):
            own = slice(WIDTHS.index(width) * FILTERS, (WIDTHS.index(width) + 1) * FILTERS)
            steps["filters"][i] = np.einsum("dfe,df->ef", known[places[:, own] + at], back[:, own])
            rows.append((places[:, own] + at).ravel())
            moves.append((back[:, own, None] * self.filters[i].T).reshape(-1, 2 * HALF))
        for name, step in steps.items():
            squares[name] += step ** 2
            getattr(self, name)[...] -= RATE * step / np.sqrt(squares[name] + 1e-8)
        rows, moves = joined.take(np.concatenate(rows), axis=0), np.concatenate(moves)
        # Only words learn, not gaps and hidden places.
        real = rows[:, 0] < BUCKETS
        rows, moves = rows[real], moves[real]
        for table in range(2):
            used, group = np.unique(rows[:, table], return_inverse=True)
            step = np.zeros((len(used), HALF), np.float32)
            np.add.at(step, group, moves[:, table * HALF:(table + 1) * HALF])
            squares["embed"][table, used] += step ** 2
            self.embed[table, used] -= RATE * step / np.sqrt(squares["embed"][table, used] + 1e-8)


def join_texts(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The texts in one array, each followed by a gap, and where each starts."""
    gap = np.full((max(WIDTHS) - 1, 2), BUCKETS, np.int64)
    lengths = np.fromiter((len(t) + len(gap) for t in texts), np.int64, len(texts))
    return np.concatenate([part for t in texts for part in (t, gap)]), np.cumsum(lengths) - lengths


@dataclass
class ToxicityModel:
    """A network, how common each word is per language, and the threshold of each language."""

    network: Network
    common: np.ndarray
    thresholds: np.ndarray

    def _measure(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Per text the strongest responses and the summed log-probability of each language."""
        joined, starts = join_texts(texts)
        _, found = self.network.respond(joined)
        bounds = np.column_stack([starts, starts + [len(t) for t in texts]]).ravel()
        return (np.stack([found[at:at + len(t)].max(axis=0) for at, t in zip(starts, texts)]),
                np.add.reduceat(self.common.take(joined[:, 0], axis=0), bounds, dtype=np.float64)[::2])

    def measure(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's logit and language, whatever its length: long texts are taken in overlapping pieces."""
        strongest = np.full((len(texts), len(WIDTHS) * FILTERS), -np.inf, np.float32)
        chances = np.zeros((len(texts), self.common.shape[1]))
        pieces, owners, held = [], [], 0

        def measured() -> None:
            if pieces:
                best, languages = self._measure(pieces)
                np.maximum.at(strongest, owners, best)
                np.add.at(chances, owners, languages)

        for i, text in enumerate(texts):
            for at in range(0, len(text), PORTION):
                # A piece repeats the words that filters starting in the one before reach into.
                pieces.append(text[max(at - max(WIDTHS) + 1, 0):at + PORTION])
                owners.append(i)
                held += len(pieces[-1])
                if held >= PORTION:
                    measured()
                    pieces, owners, held = [], [], 0
        measured()
        return self.network.logits(strongest), chances.argmax(axis=1)

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        logits, languages = self.measure(texts)
        return 1 / (1 + np.exp(self.thresholds[languages] - logits.astype(np.float64)))


def _threshold(logits: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The logit with the least weight on its wrong side, the nearest to 0 among equals; ``logits`` ascend."""
    wrong = np.concatenate([[0], np.cumsum(toxic)]) + clean.sum() - np.concatenate([[0], np.cumsum(clean)])
    edges = np.concatenate([[min(logits[0], 0) - 1], logits, [max(logits[-1], 0) + 1]])
    middles = (edges[:-1] + edges[1:]) / 2
    best = np.flatnonzero(np.isclose(wrong, wrong.min()))
    return float(middles[best[np.abs(middles[best]).argmin()]])


def _unpack(packed: bytes) -> np.ndarray:
    """``encode``'s hashes from the four bytes kept of each word."""
    both = np.frombuffer(packed, "<u4").astype(np.int64)
    return np.stack([both & 0xFFFF, both >> 16], axis=1) if len(both) else np.full((1, 2), BUCKETS, np.int64)


def _pack(text: Column) -> Column:
    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = Hashes()
        for batch in batches:
            texts = split_words(batch)
            coded = (c for at in range(0, len(texts), 1000) for c in encode_all(texts.slice(at, 1000), hashes))
            yield pa.array([b"" if c[0, 0] == BUCKETS else (c[:, 0] | c[:, 1] << 16).astype("<u4").tobytes() for c in coded],
                           pa.binary())

    return F.arrow_udf(pack, "binary")(text)


def _teaching(network: Network, text: np.ndarray) -> np.ndarray:
    """A long text cut down to the places where a filter responds most, with gaps between them."""
    if len(text) <= LONG:
        return text
    reach, best = max(WIDTHS) - 1, np.full(len(WIDTHS) * FILTERS, -np.inf)
    places = np.zeros(len(best), np.int64)
    for at in range(0, len(text), LONG):
        _, found = network.respond(text[at:at + LONG + reach])
        found = found[:LONG]
        higher = found.max(axis=0) > best
        best, places = np.where(higher, found.max(axis=0), best), np.where(higher, at + found.argmax(axis=0), places)
    return join_texts([text[at:at + reach + 1] for at in np.unique(places)])[0]


def _blocks(found: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Named arrays in blocks, which different tasks can add up."""
    blocks = [(name, i, array.ravel()[at:at + BLOCK].astype(np.float64).tobytes())
              for name, array in found.items() for i, at in enumerate(range(0, array.size, BLOCK))]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*blocks), (pa.string(), pa.int32(), pa.binary()))],
                                      ["name", "block", "numbers"])


def _sums(blocks: DataFrame) -> dict[str, np.ndarray]:
    """The arrays of all tasks added up by name; the driver gets only the sums."""
    def add(rows: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(n) for n in sorted(rows["numbers"].to_pylist())], axis=0)
        return pa.table([rows["name"][:1], rows["block"][:1], pa.array([total.tobytes()], pa.binary())], rows.column_names)

    found: dict[str, list[np.ndarray]] = {}
    for r in sorted(blocks.groupBy("name", "block").applyInArrow(add, BLOCKS).collect(), key=lambda r: (r["name"], r["block"])):
        found.setdefault(r["name"], []).append(np.frombuffer(r["numbers"]))
    return {name: np.concatenate(parts) for name, parts in found.items()}


def _counted(rows: DataFrame, count: Callable[[list[dict]], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """What ``count`` finds in all rows, counted where they are."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, array in count(batch.to_pylist()).items():
                total[name] = total[name] + array if name in total else array
        if total:
            yield _blocks(total)

    return _sums(rows.mapInArrow(counts, BLOCKS))


def _learned(rows: DataFrame, start: Network) -> dict[str, np.ndarray]:
    """What training on each part's rows changes, added up over the parts."""
    def learn(part: pa.Table) -> pa.Table:
        found = sorted(part.to_pylist(), key=lambda r: (r["place"], r["words"], r["toxic"]))
        return pa.Table.from_batches([_blocks(_learn(found, start))])

    return _sums(rows.filter(~F.col("spare")).groupBy("part").applyInArrow(learn, BLOCKS))


def _count(rows: list[dict], names: list[str]) -> dict[str, np.ndarray]:
    """How many texts and how many toxic ones have an entry, and how often each language's texts do."""
    every, bad = np.zeros((2, 2, BUCKETS + 1))
    common, learned = np.zeros((BUCKETS + 1, max(len(names), 1))), np.zeros(2)
    for r in rows:
        text = _unpack(r["words"])
        if r["lang"] is not None:
            np.add.at(common[:, names.index(r["lang"])], text[:, 0], 1)
        if not r["spare"]:
            learned += 1, r["toxic"]
            for table in range(2):
                found = np.unique(text[:, table])
                every[table, found] += 1
                bad[table, found] += r["toxic"]
    return {"every": every, "bad": bad, "common": common, "learned": learned}


def _learn(rows: list[dict], start: Network) -> dict[str, np.ndarray]:
    """How far training on a part's rows moves each number, and which entries it moves."""
    rng = np.random.default_rng(0)
    network = Network(start.embed.copy(), start.filters.copy(), start.out.copy())
    squares = {name: np.zeros_like(getattr(network, name)) for name in ("embed", "filters", "out")}
    order = np.arange(len(rows))
    for _ in range(EPOCHS):
        rng.shuffle(order)
        for at in range(0, len(order), STEP):
            some = [rows[i] for i in order[at:at + STEP]]
            network.train([_teaching(network, _unpack(r["words"])) for r in some], np.array([r["toxic"] for r in some], float),
                          squares, rng)
    moves = {name: getattr(network, name) - getattr(start, name) for name in squares}
    return moves | {"moved": moves["embed"].any(axis=2), "parts": np.ones(1)}


def _calibrate(rows: list[dict], model: ToxicityModel) -> dict[str, np.ndarray]:
    """Rows left out of training, counted by guessed language, label and logit."""
    counts = np.zeros((len(model.thresholds), 2, 2 * BINS * HIGHEST + 1))
    for at in range(0, len(rows), 200):
        logits, guessed = model.measure([_unpack(r["words"]) for r in rows[at:at + 200]])
        bins = np.rint((np.clip(logits, -HIGHEST, HIGHEST) + HIGHEST) * BINS).astype(int)
        np.add.at(counts, (guessed, [r["toxic"] for r in rows[at:at + 200]], bins), 1)
    return {"counts": counts}


def fit_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
                 toxic: str = "toxic") -> ToxicityModel | None:
    """A model of the labelled documents; None if no row has a label.

    It learns from every labelled row, whatever its length.  Labels other than
    0 and 1 are left out, as are rows with a null key.
    """
    given = labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{toxic}`").cast("int").alias("toxic")).filter("toxic in (0, 1)")
    texts = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{language}`").cast("string").alias("lang"),
                             F.col(f"`{text}`").cast("string").alias("text"))
    # Hashed words take less room than texts, so these are not shuffled to meet their labels.
    coded = texts.select("key", "lang", _pack(F.col("text")).alias("words")).hint("merge").join(given, "key")
    rows = staged(coded.select(F.xxhash64("key").alias("place"), "lang", "toxic", "words"), "labelled-words")
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.length("words")).alias("bytes")).collect()
    if not sizes:
        return None
    names = sorted(r["lang"] for r in sizes if r["lang"] is not None)
    many = 1 + max(sum(r["rows"] for r in sizes) // PART_ROWS, sum(r["bytes"] for r in sizes) // PART_BYTES)
    parts = rows.withColumns({"part": F.pmod(F.xxhash64("place"), F.lit(many)), "spare": F.pmod("place", F.lit(CALIBRATION)) == 0})

    found = _counted(parts, lambda some: _count(some, names))
    common = found["common"].reshape(BUCKETS + 1, -1) + 0.1
    start = Network.informed(found["every"].reshape(2, -1), found["bad"].reshape(2, -1), found["learned"][1] / max(found["learned"][0], 1))
    moves = _learned(parts, start)
    network = start
    if moves:  # There are none if all rows were left out of training.
        # An entry is averaged over the parts that have its words, all else over all parts.
        shares = {"embed": np.maximum(moves["moved"], 1).reshape(2, -1, 1), "filters": moves["parts"], "out": moves["parts"]}
        network = Network(**{name: (old + moves[name].reshape(old.shape) / share).astype(np.float32)
                             for name, share in shares.items() for old in [getattr(start, name)]})
    model = ToxicityModel(network, np.log(common / common.sum(axis=0)).astype(np.float32), np.zeros(common.shape[1]))
    counts = _counted(parts.filter("spare"), lambda some: _calibrate(some, model)).get("counts", np.zeros((common.shape[1], 2, 1))).reshape(common.shape[1], 2, -1)
    used = np.flatnonzero(counts.sum(axis=(0, 1)))
    if len(used):
        for i in range(len(counts)):
            # Other languages count little, yet decide where a language has few rows.
            clean, bad = (0.95 * counts[i] + 0.05 * counts.sum(axis=0))[:, used]
            model.thresholds[i] = _threshold(used / BINS - HIGHEST, bad, clean)
    return model


def toxicity(text: Column, model: ToxicityModel | None) -> Column:
    """The toxicity of each text, from 0 to 1; one half is the threshold of its language.

    A null text counts as one without words.  Without a model all scores are 0.
    """
    if model is None:
        return F.lit(0.0)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = Hashes()
        for batch in batches:
            texts, found = split_words(batch), [np.empty(0)]
            for at in range(0, len(texts), 1000):
                found.append(model.scores(encode_all(texts.slice(at, 1000), hashes)))
            yield pa.array(np.concatenate(found), pa.float64())

    return F.arrow_udf(score, "double")(text.cast("string"))
