"""Toxicity: a small convolutional text classifier trained with numpy.

Every word is the sum of two hashed embeddings, one of the whole word and one of
its first letters, so unseen endings of a known stem still count. Filters over
one, two and three words slide over the whole text; each keeps its highest value
anywhere in it, and a logistic layer weighs these. Buckets that no training text
used stay zero, which makes unknown words neutral.

Languages differ in how far their scores reach, so each has its own threshold.
The language comes from the text's function words. A score of 0.5 is the
threshold of the text's language.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinstar.llm.samples import labelled_sample
from basinstar.llm.words import WordMemory

BITS = 17
STEM = 4
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
# Labelled documents of each label used for training.
SAMPLE = {0: 5000, 1: 2500}
BLOCK = 1 << 16
# Frequent function words that tell the languages apart; others share one threshold.
FUNCTION_WORDS = {
    1: "the and of to is that with for",
    2: "der die und das ist nicht mit von",
    3: "le les et des est dans que pour",
    4: "el los las por una con del para",
}
_LANGUAGE = {}
for _number, _words in FUNCTION_WORDS.items():
    _LANGUAGE.update(dict.fromkeys(_words.split(), _number))
_WORD = re.compile(r"\w+")


def word_code(word: str) -> int:
    """Both buckets of a word and its language number, in one integer."""
    whole, stem = crc32(word.encode()), crc32(b"^" + word[:STEM].encode())
    return ((whole >> 32 - BITS) << BITS | stem >> 32 - BITS) << 3 | _LANGUAGE.get(word, 0)


@lru_cache(maxsize=1)
def word_codes() -> WordMemory:
    """One memory per Python worker, kept between its tasks."""
    return WordMemory(word_code)


def text_codes(text: str | None) -> np.ndarray:
    words = _WORD.findall((text or "").lower())
    return np.fromiter(map(word_codes().__getitem__, words), np.int64, len(words))


def language(codes: np.ndarray) -> int:
    """Number of the language with most function words in the text, 0 if it has none."""
    counts = np.bincount(codes & 7, minlength=8)
    counts[0] = 0
    return int(counts.argmax())


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    embeddings: np.ndarray
    filters: list[np.ndarray]  # for each width: offset, dimension, filter
    bias: np.ndarray
    weights: np.ndarray
    shift: float = 0.0
    thresholds: dict[int, float] = field(default_factory=dict)

    def embedded(self, codes: np.ndarray) -> np.ndarray:
        """Word vectors, with zero rows behind so that every word starts a window of each width."""
        rows = np.zeros((max(1, len(codes)) + WIDTHS[-1] - 1, DIMENSIONS), np.float32)
        words = rows[: len(codes)]
        np.take(self.embeddings, codes >> BITS + 3, axis=0, out=words)
        words += self.embeddings[codes >> 3 & (1 << BITS) - 1]
        return rows

    def pooled(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest value over the text and the word where its window starts."""
        best = np.full(len(self.bias), -np.inf, np.float32)
        at = np.zeros(len(self.bias), np.int64)
        for start in range(0, max(1, len(codes)), BLOCK):
            rows = self.embedded(codes[start : start + BLOCK + WIDTHS[-1] - 1])
            n = len(rows) - WIDTHS[-1] + 1
            values = np.empty((len(best), n), np.float32)
            for k, bank in enumerate(self.filters):
                own = values[k * FILTERS : (k + 1) * FILTERS]
                np.matmul(bank[0].T, rows[:n].T, out=own)
                for j in range(1, len(bank)):
                    own += bank[j].T @ rows[j : j + n].T
            where = values.argmax(axis=1)
            highest = values[np.arange(len(where)), where]
            better = highest > best
            best, at = np.where(better, highest, best), np.where(better, where + start, at)
        return best, at

    def logit(self, codes: np.ndarray) -> float:
        return float(np.maximum(self.pooled(codes)[0] + self.bias, 0) @ self.weights + self.shift)

    def score(self, codes: np.ndarray) -> float:
        return float(sigmoid(self.logit(codes) - self.thresholds.get(language(codes), self.thresholds.get(-1, 0.0))))


def start_model(samples: list[tuple[np.ndarray, int]]) -> ToxicityModel:
    """Random filters; the first dimension of an embedding is its bucket's smoothed log-odds of toxicity."""
    random = np.random.default_rng(11)
    seen = np.zeros((2, 1 << BITS))
    for codes, label in samples:
        seen[label, np.unique(np.concatenate([codes >> BITS + 3, codes >> 3 & (1 << BITS) - 1]))] += 1
    totals = [max(1, sum(label == value for _, label in samples)) for value in (0, 1)]
    odds = np.log((seen[1] + 0.5) / (totals[1] + 1)) - np.log((seen[0] + 0.5) / (totals[0] + 1))
    trust = seen.sum(axis=0) / (seen.sum(axis=0) + 3)
    embeddings = random.normal(0, 0.05, (1 << BITS, DIMENSIONS)).astype(np.float32)
    embeddings[:, 0] = odds * trust / 4
    embeddings[seen.sum(axis=0) == 0] = 0
    filters = [random.normal(0, 0.3, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS]
    for bank in filters:
        bank[:, 0, : FILTERS // 2] = 1 / len(bank)
    n = len(WIDTHS) * FILTERS
    return ToxicityModel(embeddings, filters, np.zeros(n, np.float32), random.normal(0, 0.1, n).astype(np.float32))


def fit(samples: list[tuple[np.ndarray, int]], epochs: int = 5, rate: float = 0.05) -> ToxicityModel:
    """Train on four fifths of ``(word codes, label)`` and set the thresholds on the rest.

    Without samples of both labels every score is near 0: nothing is known to be toxic.
    """
    model = start_model(samples)
    if len({label for _, label in samples}) < 2:
        model.weights[:] = 0
        model.thresholds[-1] = 30.0
        return model
    random = np.random.default_rng(5)
    order = random.permutation(len(samples))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    squares = {"e": np.full(len(model.embeddings), 1e-2), "b": np.full(len(model.bias), 1e-2), "w": np.full(len(model.bias), 1e-2), "f": [np.full(bank.shape, 1e-2) for bank in model.filters]}
    for _ in range(epochs):
        for i in random.permutation(used):
            codes, label = samples[i]
            best, at = model.pooled(codes)
            hidden = np.maximum(best + model.bias, 0)
            error = float(sigmoid(hidden @ model.weights + model.shift)) - label
            if abs(error) < 0.01:
                continue
            back = error * model.weights * (hidden > 0)
            for name, gradient, values in (("w", error * hidden, model.weights), ("b", back, model.bias)):
                squares[name] += gradient**2
                values -= rate * gradient / np.sqrt(squares[name])
            model.shift -= 0.1 * rate * error
            for k, bank in enumerate(model.filters):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                for j in range(len(bank)):
                    place = at[own] + j
                    inside = place < len(codes)
                    word = codes[place[inside]]
                    whole, stem = word >> BITS + 3, word >> 3 & (1 << BITS) - 1
                    to_filter = np.zeros(bank[j].shape, np.float32)
                    to_filter[:, inside] = (model.embeddings[whole] + model.embeddings[stem]).T * back[own][inside]
                    to_word = bank[j][:, inside].T * back[own][inside, None]
                    squares["f"][k][j] += to_filter**2
                    bank[j] -= rate * to_filter / np.sqrt(squares["f"][k][j])
                    for bucket in (whole, stem):
                        np.add.at(squares["e"], bucket, (to_word**2).mean(axis=1))
                        np.subtract.at(model.embeddings, bucket, rate * to_word / np.sqrt(squares["e"][bucket])[:, None])
    calibrate(model, [samples[i] for i in held] or samples)
    return model


def calibrate(model: ToxicityModel, samples: list[tuple[np.ndarray, int]], least: int = 15) -> None:
    """Set each language's threshold where it makes fewest errors; -1 holds the one for all others.

    A language needs ``least`` samples of either label to get its own.
    """
    logits = np.array([model.logit(codes) for codes, _ in samples])
    labels = np.array([label for _, label in samples])
    languages = np.array([language(codes) for codes, _ in samples])
    for number in (-1, *FUNCTION_WORDS):
        own = np.full(len(labels), True) if number == -1 else languages == number
        if number != -1 and min(labels[own].sum(), (1 - labels[own]).sum()) < least:
            continue
        x, y = logits[own], labels[own]
        order = np.argsort(x)
        x, y = np.concatenate([[x[order[0]] - 1], x[order], [x[order[-1]] + 1]]), np.concatenate([[0], y[order], [0]])
        errors = np.cumsum(y)[:-1] + (1 - y[1:-1]).sum() - np.cumsum(np.concatenate([[0], 1 - y[1:-1]]))
        fewest = np.flatnonzero(errors == errors.min())
        gap = fewest[np.argmax(x[fewest + 1] - x[fewest])]
        model.thresholds[number] = float(x[gap] + x[gap + 1]) / 2


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a sample of ``docs`` whose ``labels.toxic`` is known; only texts and labels are used."""

    @F.arrow_udf("binary")
    def codes(texts: pa.Array) -> pa.Array:
        return pa.array([text_codes(text).tobytes() for text in texts.to_pylist()], pa.binary())

    rows = labelled_sample(docs, labels, "toxic", SAMPLE).select(codes("text").alias("codes"), "label").toArrow().to_pylist()
    rows.sort(key=lambda row: (row["codes"], row["label"]))
    return fit([(np.frombuffer(row["codes"], np.int64), row["label"]) for row in rows])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each whole text from 0 to 1, toxic from 0.5 on; null counts as empty."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text_codes(text)) for text in texts.to_pylist()], pa.float64())

    return scored(text)
