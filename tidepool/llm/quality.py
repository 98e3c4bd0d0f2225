"""Text quality from random-indexing word vectors and a small neural network.

Each frequent word, and each shape of the other words, has a sparse random
index vector; a word's vector adds up the index vectors of its neighbours and
its own. A document is the mean of its words' vectors. A two-layer network
scores that mean, and a temperature fitted on rows kept aside turns the score
into a probability.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.texts import batch_udf, class_weights, held_out, sigmoid, training_texts, utf8
from tidepool.sources.tables import read_table

SAMPLE_PER_CLASS = 2500
VOCABULARY = 2000
DIMENSIONS = 96
HIDDEN = 32
INDEX_ENTRIES = 8  # non-zero entries of an index vector
WINDOW = 2
THRESHOLD = 0.3
ROWS_AT_A_TIME = 1000

# Letters of a word's shape: lower case a, upper case A, digits 0, others as they are.
_SHAPE = bytes(ord("a") if 97 <= b <= 122 or b >= 128 else ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57 else b
               for b in range(256))


def shape(word: bytes) -> bytes:
    """The word's classes of characters, runs taken once: ``Word!!`` gives ``Aa!``."""
    classes = word.translate(_SHAPE)
    return bytes(b for i, b in enumerate(classes) if not i or classes[i - 1] != b)


class _Terms(dict):
    """Numbers of words; a word outside the vocabulary gets the number of its shape, or 0."""

    LIMIT = 200_000

    def __init__(self, vocabulary: list[bytes]):
        super().__init__((word, n) for n, word in enumerate(vocabulary, 1))
        self.fixed = dict(self)

    def __missing__(self, word: bytes) -> int:
        if len(self) > self.LIMIT:
            self.clear()
            self.update(self.fixed)
        n = self[word] = self.fixed.get(b"\0" + shape(word), 0)
        return n


REPEATED = b"\0\0"  # stands for a word equal to the one before it


def _terms(words: list[bytes], numbers: _Terms) -> np.ndarray:
    terms = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
    if len(words) > 1:
        same = np.fromiter(map(bytes.__eq__, words[1:], words), bool, len(words) - 1)
        terms[1:][same] = numbers.fixed.get(REPEATED, 0)
    return terms


class QualityModel(NamedTuple):
    vocabulary: list[bytes]
    vectors: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def scores(self, texts: list[bytes], numbers: _Terms) -> np.ndarray:
        """Probability that each text is good."""
        out = np.empty(len(texts))
        for at in range(0, len(texts), ROWS_AT_A_TIME):
            part = texts[at:at + ROWS_AT_A_TIME]
            out[at:at + len(part)] = _forward(_pooled(part, numbers, self.vectors), self.layers)[1]
        return sigmoid(out / self.temperature)


def _pooled(texts: list[bytes], numbers: _Terms, vectors: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(texts), len(vectors)), np.float32)
    for row, text in zip(counts, texts):
        words = text.split()
        if words:
            row[:] = np.bincount(_terms(words, numbers), minlength=len(vectors))
            row /= len(words)
    return counts @ vectors


def _forward(x: np.ndarray, layers) -> tuple[np.ndarray, np.ndarray]:
    mean, scale, w1, b1, w2, b2 = layers
    hidden = np.tanh(((x - mean) / scale) @ w1 + b1)
    return hidden, hidden @ w2 + b2


def word_vectors(documents: list[list[bytes]], vocabulary: list[bytes]) -> np.ndarray:
    """Random-indexing vectors of unit length, one for each term and one for unknown shapes."""
    numbers, size = _Terms(vocabulary), len(vocabulary) + 1
    rng = np.random.default_rng(11)
    index = np.zeros((size, DIMENSIONS), np.float32)
    for row in index:
        row[rng.choice(DIMENSIONS, INDEX_ENTRIES, replace=False)] = rng.choice([-1.0, 1.0], INDEX_ENTRIES)
    near = np.zeros(size * size, np.float32)
    for words in documents:
        terms = _terms(words, numbers).astype(np.int64)
        for step in range(1, min(WINDOW + 1, len(terms))):
            pairs, counts = np.unique(terms[:-step] * size + terms[step:], return_counts=True)
            near[pairs] += counts
    near = near.reshape(size, size)
    near += near.T
    context = (near / np.maximum(near.sum(axis=1, keepdims=True), 1)) @ index
    context -= context.mean(axis=0)
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-6)
    vectors = context + index / np.sqrt(INDEX_ENTRIES)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)).astype(np.float32)


def _train_network(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 400) -> tuple[np.ndarray, ...]:
    """Full-batch Adam on the weighted log loss with a small weight decay."""
    rng = np.random.default_rng(5)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-4
    z = (x - mean) / scale
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        w1, b1, w2, b2 = layers
        hidden = np.tanh(z @ w1 + b1)
        error = (sigmoid(hidden @ w2 + b2) - y) * weight / len(y)
        back = np.outer(error, w2) * (1 - hidden ** 2)
        for i, gradient in enumerate((z.T @ back + 1e-3 * w1, back.sum(axis=0), hidden.T @ error + 1e-3 * w2, error.sum(keepdims=True))):
            first[i] = 0.9 * first[i] + 0.1 * gradient
            second[i] = 0.99 * second[i] + 0.01 * gradient ** 2
            layers[i] = layers[i] - 0.01 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-8)
    return mean, scale, *layers


def _temperature(logits: np.ndarray, y: np.ndarray, weight: np.ndarray) -> float:
    """The divisor of the scores with the least log loss."""
    grid = np.geomspace(0.25, 8, 41)
    losses = [(weight * np.logaddexp(0, np.where(y == 1, -logits, logits) / t)).mean() for t in grid]
    return float(grid[int(np.argmin(losses))])


def train(texts: list[bytes], labels: np.ndarray, shares: dict) -> QualityModel | None:
    """Fit on labelled texts; every fifth sets the temperature. None when a class has no text."""
    if len(set(labels.tolist())) < 2:
        return None
    documents = [text.split() for text in texts]
    counts = Counter(word for words in documents for word in words)
    shapes = Counter()
    for word, n in counts.items():
        shapes[b"\0" + shape(word)] += n
    vocabulary = [REPEATED, *(s for s, _ in shapes.most_common(VOCABULARY // 4)), *(w for w, n in counts.most_common(VOCABULARY * 3 // 4) if n > 2)]
    vectors, numbers = word_vectors(documents, vocabulary), _Terms(vocabulary)
    x = np.concatenate([_pooled(texts[at:at + ROWS_AT_A_TIME], numbers, vectors) for at in range(0, len(texts), ROWS_AT_A_TIME)]).astype(np.float64)
    y, weight = labels.astype(float), class_weights(labels, shares)
    aside = np.arange(len(y)) % 5 == 4
    layers = _train_network(x[~aside], y[~aside], weight[~aside])
    _, logits = _forward(x[aside], layers)
    return QualityModel(vocabulary, vectors, layers, _temperature(logits, y[aside], weight[aside]) if aside.any() else 1.0)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Quality of each whole text; a null text counts as empty.

    Without a model (no labelled rows of both classes) every score is 0.5.
    Returns doc_id, held_out, score, predicted.
    """

    def make():
        numbers = _Terms(model.vocabulary) if model else None
        return lambda texts: pa.array(model.scores(texts, numbers) if model else np.full(len(texts), 0.5), pa.float64())

    scored = docs.select("doc_id", held_out().alias("held_out"), batch_udf("double", make)(utf8("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    return score_quality(docs, train(*training_texts(docs, read_table(spark, base_dir, "labels"), "quality", SAMPLE_PER_CLASS)))
