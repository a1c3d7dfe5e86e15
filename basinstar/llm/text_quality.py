"""Quality rules: a learned judge of documents next to a few fixed text statistics.

The judge is a logistic regression on hashed character trigrams, words and word
pairs. Its inputs are mean weights over a text, so long and short texts are
judged alike. It is fitted on a bounded sample of labelled documents, and a part
of the sample that the fit never sees turns its output into a probability.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinstar.llm.samples import labelled_sample

WHITE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
CHAR_BITS, WORD_BITS = 16, 17
# Labelled documents of each label used for fitting.
SAMPLE = {0: 1500, 1: 2500}
LEAST_PROBABILITY = 0.5
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

STATISTICS = pa.struct([(name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] + [("p_good", pa.float64())])
STATISTICS_TYPE = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, p_good double"


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of three that occurs at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts, total, covered = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + 3 - max(start, covered)
            covered = start + 3
    return total


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return len(lines) - len(set(lines))


def char_features(text: bytes) -> np.ndarray:
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    return ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(32 - CHAR_BITS)).astype(np.uint16)


def word_features(words: list[bytes]) -> np.ndarray:
    single = np.fromiter(map(crc32, words), np.uint32, len(words))
    pairs = single[:-1] * np.uint32(31) ^ single[1:]
    return np.concatenate([single, pairs]) * np.uint32(2654435761) >> np.uint32(32 - WORD_BITS)


def mean_weight(weights: np.ndarray, features: np.ndarray) -> float:
    return float(weights[features].mean()) if len(features) else 0.0


@dataclass
class QualityModel:
    chars: np.ndarray
    words: np.ndarray
    bias: float = 0.0
    slope: float = 1.0  # of the calibration
    shift: float = 0.0

    def logit(self, chars: np.ndarray, words: np.ndarray) -> float:
        return self.bias + mean_weight(self.chars, chars) + mean_weight(self.words, words)

    def probability(self, chars: np.ndarray, words: np.ndarray) -> float:
        return float(sigmoid(self.slope * self.logit(chars, words) + self.shift))


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(samples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 12, batch: int = 64, rate: float = 0.5) -> QualityModel:
    """Fit on four fifths of ``(char features, word features, label)`` and calibrate on the rest.

    Without samples of both labels every text gets probability 1: nothing is known against it.
    """
    model = QualityModel(np.zeros(1 << CHAR_BITS, np.float32), np.zeros(1 << WORD_BITS, np.float32))
    if len({label for *_, label in samples}) < 2:
        model.shift = 30.0
        return model
    order = np.random.default_rng(7).permutation(len(samples))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    squares = [np.full(len(w), 1e-8) for w in (model.chars, model.words)]
    for _ in range(epochs):
        for start in range(0, len(used), batch):
            part = [samples[i] for i in used[start : start + batch]]
            errors = [float(sigmoid(model.logit(c, w))) - label for c, w, label in part]
            model.bias -= 0.1 * float(np.mean(errors))
            for k, weights in enumerate((model.chars, model.words)):
                features = np.concatenate([row[k] for row in part])
                shares = np.concatenate([np.full(len(row[k]), e / max(1, len(row[k]))) for row, e in zip(part, errors)])
                gradient = np.bincount(features, shares, len(weights))
                squares[k] += gradient**2
                weights -= (rate * gradient / np.sqrt(squares[k])).astype(np.float32)
    calibrate(model, [samples[i] for i in held])
    return model


def calibrate(model: QualityModel, samples: list[tuple[np.ndarray, np.ndarray, int]], steps: int = 2000) -> None:
    """Fit slope and shift of the log-odds on unseen samples (Platt scaling with smoothed targets)."""
    labels = np.array([label for *_, label in samples])
    good, bad = int(labels.sum()), int(len(labels) - labels.sum())
    if not good or not bad:
        return
    targets = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    logits = np.array([model.logit(c, w) for c, w, _ in samples])
    scale = max(1e-6, float(np.abs(logits).mean()))
    x, slope, shift = logits / scale, 1.0, 0.0
    for _ in range(steps):
        error = sigmoid(slope * x + shift) - targets
        slope -= 0.5 * float((error * x).mean())
        shift -= 0.5 * float(error.mean())
    model.slope, model.shift = max(slope, 0.0) / scale, shift


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the judge on a sample of ``docs`` whose ``labels.quality`` is known."""

    @F.arrow_udf("chars binary, words binary")
    def features(texts: pa.Array) -> pa.Array:
        rows = [text.as_py().encode() for text in texts]
        return pa.array(
            [{"chars": char_features(text).tobytes(), "words": word_features(text.split()).tobytes()} for text in rows],
            pa.struct([("chars", pa.binary()), ("words", pa.binary())]),
        )

    rows = labelled_sample(docs, labels, "quality", SAMPLE).select(features("text").alias("f"), "label").select("f.*", "label").toArrow().to_pylist()
    rows.sort(key=lambda row: (row["chars"], row["words"], row["label"]))
    return fit([(np.frombuffer(r["chars"], np.uint16), np.frombuffer(r["words"], np.uint32), r["label"]) for r in rows])


def text_statistics(text: Column, model: QualityModel) -> Column:
    """Statistics of each whole text and the judged probability that it is good; null counts as empty."""

    @F.arrow_udf(STATISTICS_TYPE)
    def statistics(texts: pa.Array) -> pa.Array:
        columns: list[list] = [[] for _ in range(6)]
        for text in texts.to_pylist():
            text = text or ""
            raw = text.encode()
            words = raw.split()
            values = (
                len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)), duplicate_lines(text),
                repeated_words(words), model.probability(char_features(raw), word_features(words)),
            )
            for column, value in zip(columns, values):
                column.append(value)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, STATISTICS)], fields=list(STATISTICS))

    return statistics(text)


def base_failed(quality: Column) -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (quality.n_words < LEAST_WORDS) | (100 * quality.n_repeat_words > MOST_REPEATED_PERCENT * quality.n_words)


def judge(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with the text statistics as struct ``quality``, and ``base_failed`` and ``kept``.

    Existing columns of these names are replaced. The judge decides on the texts that pass the base rules.
    """
    q = F.col("quality")
    return (
        docs.withColumn("quality", text_statistics(F.col("text"), model))
        .withColumn("base_failed", base_failed(q))
        .withColumn("kept", ~F.col("base_failed") & (q.p_good >= LEAST_PROBABILITY))
    )


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with their own columns."""
    q = F.col("_quality")
    judged = docs.withColumn("_quality", text_statistics(F.col("text"), model))
    return judged.where(~base_failed(q) & (q.p_good >= LEAST_PROBABILITY)).drop("_quality")
