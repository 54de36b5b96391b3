"""Score texts for toxicity after undoing disguised spelling.

A noisy-channel model restores words written in leetspeak, letter by letter or
with repeated letters: a character language model, counted over all documents,
picks the likeliest reading of each (Viterbi). A logistic regression over the
restored words and word beginnings then gives the score.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcflow.llm.staging import Staging

#: Letters that a digit or sign may stand for.
LEET = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou",
}
SYMBOLS = 32  # boundary, a to z, any other letter; the rest is unused
_OTHER = 27
_CODES = bytes(
    c - 96 if 97 <= c <= 122 else c - 64 if 65 <= c <= 90 else _OTHER if c >= 128 else 0 for c in range(256)
)
_NOISY = re.compile(r"[^\W\d_][\d@$!|+(€£*._\-]+[^\W\d_]|(.)\1\1")
#: A digit at either end or a doubled letter, which may be meant as written.
_UNSURE = re.compile(r"^\d+[^\W\d_]|[^\W\d_]\d+$|([^\W\d_])\1")
_LETTER = r"[\w@$!|+(€£*]"
_SPACED = re.compile(rf"(?<!\w)(?<!\w['’]){_LETTER}(?:[\s.\-_*]{_LETTER}){{2,}}(?!\w)")
_EDGES = "".join(map(chr, range(33, 48))) + ":;<=>?@[\\]^_`{|}~"
_ALONE = {"a", "i", "u"}  # words of one letter, which may stand next to one spelt letter by letter
PREFIXES = (3, 4, 5, 6, 7)
FEATURES = 1 << 22


def letter_triples(texts: list[str]):
    """How often each symbol follows each two, as an array of SYMBOLS^3 counts."""
    import numpy as np

    codes = np.frombuffer("\n".join(texts).encode().translate(_CODES), np.uint8)
    if len(codes) < 3:
        return np.zeros(SYMBOLS**3, np.int64)
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    total = np.zeros(SYMBOLS**3, np.int64)
    for first in range(0, len(codes) - 2, 1 << 20):  # wide numbers for a part of a long text at a time
        part = codes[first : first + (1 << 20) + 2].astype(np.int32)
        total += np.bincount(part[:-2] * SYMBOLS**2 + part[1:-1] * SYMBOLS + part[2:], minlength=SYMBOLS**3)
    return total


def language_model(documents: DataFrame, text_column: str = "text") -> list[float]:
    """Log-probabilities of a symbol after two others, from all texts; SYMBOLS^3 numbers whatever the corpus."""
    import numpy as np

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            texts = batch.column(0)
            for first in range(0, len(texts), 500):
                total += letter_triples([text or "" for text in texts.slice(first, 500).to_pylist()])
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["triple", "n"])

    counts = np.zeros(SYMBOLS**3)
    parts = documents.select(F.col(text_column).cast("string")).mapInArrow(count, "triple long, n long")
    for row in parts.groupBy("triple").agg(F.sum("n").alias("n")).collect():
        counts[row.triple] = row.n
    table = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    table[0, 0] = table[:, 0].sum(0)  # at the start of a word it doesn't matter how the last one ended
    table += 0.1
    return np.log(table / table.sum(2, keepdims=True)).ravel().tolist()


def restore(word: str, model: list[float]) -> str:
    """The likeliest plain spelling of a disguised lower-case word; may hold spaces."""
    best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    last = ""
    for char in word:
        if char in LEET:
            readings = [(letter, ord(letter) - 96, -0.5) for letter in LEET[char]] + [("", None, -15.0)]
        elif "a" <= char <= "z":
            readings = [(char, ord(char) - 96, 0.0)]
        elif char.isalpha():
            readings = [(char, _OTHER, 0.0)]
        else:
            readings = [("", None, -0.5), (" ", 0, -5.0)]
        if char == last:
            readings.append(("", None, -0.5))
        now: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, text) in best.items():
            for letter, code, cost in readings:
                state = (a, b) if code is None else (b, code)
                value = score + cost + (0.0 if code is None else model[(a * SYMBOLS + b) * SYMBOLS + code])
                if state not in now or value > now[state][0]:
                    now[state] = (value, (text, letter) if letter else text)
        best, last = now, char
    end = max(best, key=lambda state: best[state][0] + model[(state[0] * SYMBOLS + state[1]) * SYMBOLS])
    letters, text = [], best[end][1]
    while text:
        text, letter = text
        letters.append(letter)
    return "".join(reversed(letters))


def _spelt(row: str) -> set[str]:
    """The parts of a row of single letters that may be a word: all, and without signs or one-letter words at its ends."""
    parts = {row, row.strip(_EDGES + " \t\r\n")}
    parts |= {part[2:] for part in parts if part[:1] in _ALONE}
    return parts | {part[:-2] for part in parts if part[-1:] in _ALONE}


def _with_end_signs(word: str, core: str) -> set[str]:
    """``core`` with the signs next to it that may stand for its first or last letter."""
    first = word.find(core)
    before, after = word[max(first - 1, 0) : first], word[first + len(core) :][:1]
    before = before if before in LEET and not (before == "(" and ")" in word) else ""
    after = after if after in LEET else ""
    return {before + core, core + after, before + core + after} - {core} if core else set()


class WordFeatures(dict):
    """The features of each lower-case word as written: its restored words and their beginnings.

    With ``only``, other features are left out. At most ``max_words`` words are remembered.
    """

    def __init__(self, model: list[float], only: dict[int, int] | None = None, max_words: int = 250_000):
        super().__init__()
        self.model, self.only, self.max_words = model, only, max_words

    def __missing__(self, word: str) -> tuple[int, ...]:
        core = word.strip(_EDGES)
        readings = {core}
        if len(word.split(None, 1)) > 1:
            if any(map(str.isalpha, word)):  # digits alone are numbers in a row
                readings = {reading for part in _spelt(word) for reading in restore(part, self.model).split()}
        elif _NOISY.search(core):
            readings = set(restore(core, self.model).split())
        elif _UNSURE.search(core):
            readings.update(restore(core, self.model).split())
        if len(word.split(None, 1)) < 2:
            for part in _with_end_signs(word, core):
                readings.update(restore(part, self.model).split())
        found = set()
        for reading in readings:
            if reading:
                found.add(zlib.crc32(b"=" + reading.encode()) % FEATURES)
                found.update(zlib.crc32(reading[:n].encode()) % FEATURES for n in PREFIXES if n < len(reading))
        if self.only is not None:
            found = {self.only[feature] for feature in found if feature in self.only}
        if len(self) >= self.max_words:
            self.clear()
        self[word] = kept = tuple(found)
        return kept

    def of(self, text: str | None) -> set[int]:
        text = (text or "").lower()
        words = set(text.split())
        words.update(match[0] for match in _SPACED.finditer(text))
        return set().union(*map(self.__getitem__, words))


@dataclass(frozen=True)
class ToxicityModel:
    """Language model, feature numbers, their weights and the score of a text without any of them."""

    letters: list[float]
    features: dict[int, int]
    weights: list[float]
    bias: float


def _regression(examples: list, labels: list, count: int, rounds: int = 500, ridge: float = 0.2):
    """Weights and bias of a logistic regression on sets of features, by gradient descent with adaptive steps."""
    import numpy as np

    rows = np.repeat(np.arange(len(examples)), [len(example) for example in examples])
    columns = np.array([feature for example in examples for feature in example], np.int64)
    labels = np.array(labels, float)
    values = np.append(np.zeros(count), np.log(labels.mean() / (1 - labels.mean())))
    mean, square = np.zeros(count + 1), np.zeros(count + 1)
    for k in range(1, rounds + 1):
        raw = values[-1] + np.bincount(rows, values[columns], len(examples))
        error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels
        slope = np.append(np.bincount(columns, error[rows], count) + ridge * values[:-1], error.sum()) / len(labels)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values -= 0.05 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return values[:-1].tolist(), float(values[-1])


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Count the language model over all documents and fit the classifier on labelled ones.

    At most ``max_examples`` labelled documents are used, drawn by a hash of
    their id, and of equal texts one. All features that clearly point to toxic
    texts among them enter the fit. Labels other than 0 and 1 are ignored; a
    document labelled both ways counts as toxic. If either class is missing,
    every text scores that class's share.
    """
    letters = language_model(documents, text_column)
    sample = (
        labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("_id"))
        .agg(F.max(label_column).cast("int").alias("_toxic"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_examples)
    )
    examples = Staging(documents.sparkSession, "toxicity").keep(
        documents.join(F.broadcast(sample), F.col(id_column) == F.col("_id"))
        .groupBy(F.col(text_column).cast("string").alias("text"))
        .agg(F.max("_toxic").alias("toxic"))
    )
    sizes = {row.toxic: row["count"] for row in examples.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel(letters, {}, [], 30.0 if toxic else -30.0)

    def count(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        words, found = WordFeatures(letters, max_words=50_000), np.zeros((2, FEATURES), np.int32)
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found[label, list(words.of(text))] += 1
        seen = np.flatnonzero(found.any(0))
        columns = [pa.array(seen), pa.array(found[0, seen], pa.int64()), pa.array(found[1, seen], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["feature", "clean", "toxic"])

    def log_odds(column: str, total: int):
        return F.log((F.col(column) + 0.5) / (total - F.col(column) + 0.5))

    hinting = [
        row.feature
        for row in examples.mapInArrow(count, "feature long, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") >= 3)
        .withColumn(
            "strength",
            (log_odds("toxic", toxic) - log_odds("clean", clean))
            / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5)),
        )
        .where("strength >= 2")
        .orderBy("feature")
        .collect()
    ]
    numbers = {feature: k for k, feature in enumerate(hinting)}

    def hold(batches: Iterator) -> Iterator:
        import pyarrow as pa

        words = WordFeatures(letters, numbers)
        for batch in batches:
            found = [sorted(words.of(text)) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.int64()))], names=["toxic", "found"])

    rows = examples.mapInArrow(hold, "toxic int, found array<long>").collect()
    weights, bias = _regression([row.found for row in rows], [row.toxic for row in rows], len(numbers))
    return ToxicityModel(letters, numbers, weights, bias)


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "toxicity"
) -> DataFrame:
    """Add ``score_column``, a score from 0 to 1, to every row; a column of that name is replaced.

    The score depends on the text alone. Null and empty texts get the score of
    a text without any sign of toxicity.
    """
    # The workers keep what a broadcast object has learnt from one task to the next.
    shared = documents.sparkSession.sparkContext.broadcast(WordFeatures(model.letters, model.features))
    weights, bias = model.weights, model.bias

    @F.arrow_udf("double")
    def score(texts):
        import math

        import pyarrow as pa

        words, scores = shared.value, []
        for first in range(0, len(texts), 500):
            for text in texts.slice(first, 500).to_pylist():
                raw = bias + sum(weights[feature] for feature in sorted(words.of(text)))
                scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, raw)))))
        return pa.array(scores, pa.float64())

    return documents.withColumn(score_column, score(F.col(text_column).cast("string")))
