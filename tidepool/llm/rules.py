"""Quality rules: fixed counts over each text, then a learned verdict.

The verdict comes from a logistic regression over hashed words, word pairs and
letter trigrams, trained on labelled rows and calibrated on rows kept aside.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidepool.llm.texts import batch_udf, class_weights, run_hashes, sigmoid, training_texts, utf8
from tidepool.sources.tables import read_table

SAMPLE_PER_CLASS = 2000
BUCKET_BITS = 18
LETTER_BLOCK = 1_000_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_SCORE = 0.3
SYMBOLS = b"#*$%&|<>"

_SPACES = b" \t\n\v\f\r"
_LATER_BYTES = bytes(range(0x80, 0xC0))  # of a code point; its first byte stays


class Counts(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool


def count(text: bytes, words: list[bytes]) -> Counts:
    """The fixed counts of a text and whether they fail it."""
    lines = [line for line in text.split(b"\n") if line.strip(_SPACES)]
    repeated = 0
    if len(words) > 3:
        _, which, times = np.unique(run_hashes(words, 3), return_inverse=True, return_counts=True)
        twice, covered = times[which] > 1, np.zeros(len(words), bool)
        for shift in range(3):
            covered[shift:len(words) - 2 + shift] |= twice
        repeated = int(covered.sum())
    return Counts(len(words), len(text.translate(None, _SPACES + _LATER_BYTES)), len(text) - len(text.translate(None, SYMBOLS)),
                  len(lines) - len(set(lines)), repeated,
                  len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words))


def _buckets(text: bytes, words: list[bytes]) -> list[np.ndarray]:
    """Hashed words, word pairs and letter trigrams, each family in text order."""
    families = [(run_hashes(words, size) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) for size in (1, 2)]
    parts = []
    for at in range(0, len(text) - 2, LETTER_BLOCK):
        b = np.frombuffer(text[at:at + LETTER_BLOCK + 2], np.uint8).astype(np.uint32)
        parts.append((((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64))
    return [*families, np.concatenate(parts) if parts else np.empty(0, np.int64)]


class RulesModel(NamedTuple):
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, text: bytes, words: list[bytes]) -> float:
        """Probability that the text is good."""
        total = self.bias + sum(float(self.weights[f].mean()) for f in _buckets(text, words) if len(f))
        return float(sigmoid(np.float64(self.slope * total + self.shift)))


def train(texts: list[bytes], labels: np.ndarray, shares: dict, steps: int = 80) -> RulesModel | None:
    """Full-batch Adam on the weighted log loss. None when a class has no text."""
    if len(set(labels.tolist())) < 2:
        return None
    rows, buckets, values = [], [], []
    for n, text in enumerate(texts):
        for family in _buckets(text, text.split()):
            own, times = np.unique(family, return_counts=True)
            rows.append(np.full(len(own), n, np.int32))
            buckets.append(own.astype(np.int32))
            values.append((times / max(len(family), 1)).astype(np.float32))
    row, bucket, value = map(np.concatenate, (rows, buckets, values))
    y, weight = labels.astype(float), class_weights(labels, shares)
    aside = np.arange(len(y)) % 5 == 4
    used = np.where(aside, 0.0, weight)
    w, b = np.zeros(1 << BUCKET_BITS), 0.0
    first, second = np.zeros(len(w) + 1), np.zeros(len(w) + 1)

    def totals() -> np.ndarray:
        return np.bincount(row, value * w[bucket], minlength=len(y)) + b

    for step in range(1, steps + 1):
        error = (sigmoid(totals()) - y) * used / used.sum()
        gradient = np.append(np.bincount(bucket, value * error[row], minlength=len(w)), error.sum())
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        move = 0.3 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
        w, b = w - move[:-1], b - move[-1]
    slope, shift = _calibrate(totals()[aside], y[aside], weight[aside]) if len(set(y[aside])) == 2 else (1.0, 0.0)
    return RulesModel(w.astype(np.float32), float(b), slope, shift)


def _calibrate(total: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the score with the least log loss, held near 1 and 0 on few rows."""
    x, theta = np.stack([total, np.ones(len(total))], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        p = sigmoid(x @ theta)
        gradient = x.T @ (weight * (p - y)) + 0.5 * (theta - [1.0, 0.0])
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(2)
        theta = theta - np.clip(np.linalg.solve(curve, gradient), -1, 1)
    return (float(theta[0]), float(theta[1])) if theta[0] > 0 else (1.0, 0.0)


_TYPE = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
         "base_failed boolean, kept boolean, score double")


def apply_rules(docs: DataFrame, model: RulesModel | None) -> DataFrame:
    """Counts and verdict of each whole text; a null text counts as empty.

    A text is kept when its counts pass and its score reaches ``MIN_SCORE``.
    Without a model the counts alone decide and the score is null.
    """
    names = [field.split()[0] for field in _TYPE.split(", ")]

    def judge(texts: list[bytes]) -> pa.Array:
        rows = []
        for text in texts:
            words = text.split()
            counts = count(text, words)
            score = model.score(text, words) if model else None
            rows.append((*counts, not counts.base_failed and (score is None or score >= MIN_SCORE), score))
        columns = list(zip(*rows)) or [()] * len(names)
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    found = batch_udf(_TYPE, lambda: judge)(utf8("text"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality rules over every document, learned from the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    return apply_rules(docs, train(*training_texts(docs, read_table(spark, base_dir, "labels"), "quality", SAMPLE_PER_CLASS)))
