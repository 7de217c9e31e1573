"""Language identification by unigrams of pieces, summed over all segmentations.

A public subword vocabulary gives the pieces.  Each language has a probability
for each piece, fitted by expectation-maximisation.  A word's probability is
the sum over all ways to cut it into pieces, found by a forward algorithm; a
text's is the product over its words.
"""

from __future__ import annotations

import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import key_text

UNKNOWN = "und"
#: Labelled rows that each language is fitted on.
ROWS_PER_LANGUAGE = 2000
#: Letter runs are cut at this length, which keeps probabilities within floating-point range.
WORD = re.compile(r"[^\W\d_]{1,32}")
#: Signs such as fractions and circled digits, which the pattern above counts among letters.
SIGNS = "".join(c for c in map(chr, range(sys.maxunicode)) if unicodedata.category(c) in ("No", "Nl"))
#: Leaves them out, but is slow, so it is used only where a text has characters in their range.
STRICT_WORD = re.compile(rf"[^\W\d_{SIGNS}]{{1,32}}")
MAY_HAVE_SIGNS = re.compile(f"[²³¹¼½¾{min(c for c in SIGNS if c > 'ÿ')}-{max(SIGNS)}]")
START = "▁"
FLOOR = 1e-8
ROUNDS = 4
#: Word scores that a worker remembers, and characters of text whose words it holds at once.
REMEMBERED = 300_000
PORTION = 4_000_000


def letter_runs(text: str | None) -> list[str]:
    """The runs of letters in a text, in lower case."""
    text = (text or "").lower()
    return (STRICT_WORD if MAY_HAVE_SIGNS.search(text) else WORD).findall(text)


def load_pieces(path: str | None = None) -> list[str]:
    """Lower-case pieces of letters from a sentencepiece model file."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if p == p.lower() and (p == START or p.removeprefix(START).isalpha())})


class Pieces:
    """Looks up all pieces that start anywhere in equally long words."""

    FACTOR = np.uint64(1_099_511_628_211)

    def __init__(self, pieces: list[str]):
        self.size, self.by_length = len(pieces), {}
        for length in sorted({len(p) for p in pieces}):
            numbers = np.array([i for i, p in enumerate(pieces) if len(p) == length])
            codes = self._codes([pieces[i] for i in numbers])
            hashes = self._hash(codes, length)[:, 0]
            order = np.argsort(hashes)
            self.by_length[length] = hashes[order], numbers[order]

    @staticmethod
    def _codes(words: list[str]) -> np.ndarray:
        return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1)

    def _hash(self, codes: np.ndarray, length: int) -> np.ndarray:
        width = codes.shape[1] - length + 1
        total = np.zeros((len(codes), width), np.uint64)
        for i in range(length):
            total = total * self.FACTOR + codes[:, i:i + width].astype(np.uint64) + np.uint64(1)
        return total

    def lattice(self, words: list[str]) -> dict[int, np.ndarray]:
        """By piece length: the piece at each word and start, or the number of pieces if there is none.

        A single character that is no piece gets the number after that.
        """
        codes, found = self._codes(words), {}
        for length in range(1, min(codes.shape[1], max(self.by_length)) + 1):
            hashes, numbers = self.by_length.get(length, (np.zeros(1, np.uint64), np.array([self.size])))
            wanted = self._hash(codes, length)
            at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
            found[length] = np.where(hashes[at] == wanted, numbers[at], self.size + (length == 1))
        return found


def _forward(lattice: dict[int, np.ndarray], chances: np.ndarray) -> list[np.ndarray]:
    """Per position, the summed probability of all segmentations up to it (words x languages)."""
    count, width = lattice[1].shape
    sums = [np.ones((count, chances.shape[1]))]
    for end in range(1, width + 1):
        total = np.zeros_like(sums[0])
        for length in lattice:
            if length <= end:
                total += sums[end - length] * chances[lattice[length][:, end - length]]
        sums.append(total)
    return sums


def _backward(lattice: dict[int, np.ndarray], chances: np.ndarray) -> list[np.ndarray]:
    count, width = lattice[1].shape
    sums = [np.ones((count, chances.shape[1]))] * (width + 1)
    for start in reversed(range(width)):
        total = np.zeros_like(sums[-1])
        for length in lattice:
            if start + length <= width:
                total += sums[start + length] * chances[lattice[length][:, start]]
        sums[start] = total
    return sums


def by_length(words: list[str]) -> Iterator[np.ndarray]:
    """Indices of words of equal length, in portions of a bounded size."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        for at in range(0, len(group), 20_000):
            yield group[at:at + 20_000]


def fit_pieces(pieces: Pieces, words: list[str], counts: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Piece probabilities of one language from its word counts.

    The last two entries stand for "no such piece" (0) and for a character
    outside the vocabulary.
    """
    chances = np.full((pieces.size + 2, 1), 1 / (pieces.size + 1))
    chances[pieces.size] = 0
    groups = [(group, pieces.lattice([START + words[i] for i in group])) for group in by_length(words) if len(group)]
    for _ in range(rounds):
        expected = np.full(pieces.size + 2, 0.01)
        for group, lattice in groups:
            forward, backward = _forward(lattice, chances), _backward(lattice, chances)
            weight = counts[group] / forward[-1][:, 0]
            for length, numbers in lattice.items():
                for start in range(numbers.shape[1]):
                    found = numbers[:, start]
                    share = forward[start][:, 0] * chances[found, 0] * backward[start + length][:, 0] * weight
                    expected += np.bincount(found, share, len(expected))
        expected[pieces.size] = 0
        chances[:, 0] = np.maximum(expected / expected.sum(), FLOOR)
        chances[pieces.size] = 0
    return chances[:, 0]


@dataclass
class LanguageModel:
    """Piece probabilities of each language, and the log-probabilities of words seen lately."""

    languages: list[str]
    pieces: list[str]
    chances: np.ndarray
    _table: Pieces | None = None
    _known: dict[str, int] = field(default_factory=dict)
    _scores: np.ndarray | None = None

    def __getstate__(self):
        return {"languages": self.languages, "pieces": self.pieces, "chances": self.chances,
                "_table": None, "_known": {}, "_scores": None}

    def word_scores(self, words: list[str]) -> np.ndarray:
        """The log-probability of each word in each language."""
        self._table = self._table or Pieces(self.pieces)
        scores = np.empty((len(words), len(self.languages)))
        for group in by_length(words):
            if len(group):
                lattice = self._table.lattice([START + words[i] for i in group])
                scores[group] = np.log(_forward(lattice, self.chances)[-1])
        return scores

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The most probable language of each text and its posterior probability."""
        if self._scores is None or len(self._known) > REMEMBERED:
            self._known, self._scores = {}, np.empty((0, len(self.languages)))
        split = [letter_runs(t) for t in texts]
        fresh = list({w for words in split for w in words} - self._known.keys())
        self._known.update(zip(fresh, range(len(self._known), len(self._known) + len(fresh))))
        self._scores = np.concatenate([self._scores, self.word_scores(fresh)])
        names, chances = [], []
        for words in split:
            if not words or not self.languages:
                names.append(UNKNOWN)
                chances.append(0.0)
                continue
            total = self._scores[np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))].sum(axis=0)
            best = int(total.argmax())
            names.append(self.languages[best])
            chances.append(float(1 / np.exp(np.minimum(total - total[best], 0)).sum()))
        return names, chances

    def predicted(self, texts: list[str | None]) -> pa.Array:
        names, scores = self.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])


def fit_languages(labelled: DataFrame, pieces: list[str], key: str = "doc_id", text: str = "text", lang: str = "lang",
                  rows: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit piece probabilities on about ``rows`` labelled rows of each language.

    A hash of the key picks the rows.  Spark counts all their words, and each
    language is fitted in a task of its own.  Rows without a label are left out.
    """
    named = labelled.select(F.xxhash64(key_text(F.col(f"`{key}`"))).alias("place"),
                            F.col(f"`{lang}`").cast("string").alias("lang"),
                            F.col(f"`{text}`").cast("string").alias("text")).filter(F.col("lang").isNotNull())
    # One row per language.
    shares = named.groupBy("lang").agg((F.lit(rows) / F.count(F.lit(1))).alias("share"))
    sample = (named.join(F.broadcast(shares), "lang")
              .filter(F.pmod("place", F.lit(1_000_000)) < F.col("share") * 1_000_000))
    counts = (sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{1,32})"))).alias("word"))
              .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("count")))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group[group["word"].str.fullmatch(WORD.pattern)].sort_values("word")
        chances = fit_pieces(Pieces(pieces), group["word"].tolist(), group["count"].to_numpy(np.float64))
        return pd.DataFrame({"lang": [group["lang"].iloc[0]] if len(group) else [],
                             "chances": [chances] if len(group) else []})

    # One row of fixed length per language.
    models = sorted(counts.groupBy("lang").applyInPandas(fit, "lang string, chances array<double>").collect())
    chances = np.array([m["chances"] for m in models]).T if models else np.empty((len(pieces) + 2, 0))
    return LanguageModel([m["lang"] for m in models], pieces, chances)


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """The struct (lang, score) of a text: its most probable language and that one's posterior.

    Whole texts are read.  A null text or one without letters is ``und`` with
    score 0, as is every text if nothing could be learned.
    """
    @F.arrow_udf("struct<lang:string,score:double>")
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            waiting, size = [], 0
            for text in batch:
                waiting.append(text.as_py())
                size += len(waiting[-1] or "")
                if size >= PORTION:
                    yield model.predicted(waiting)
                    waiting, size = [], 0
            yield model.predicted(waiting)
    return column(text)
