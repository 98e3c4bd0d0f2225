"""Toxic texts, learned from confirmed examples and unlabelled text.

Nobody confirms that a text is harmless, so the classifiers never see a
negative example. Unlabelled text is drawn from all documents, so every kind of
text takes part, whatever the labels cover. The risk of calling harmless text toxic is estimated from
unlabelled text minus the share that toxic text must have in it; where that
difference falls below zero the classifier has begun to memorise, and the step
is taken back. Several classifiers, each with its own draw of unlabelled text,
are averaged.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.texts import batch_udf, held_out, sigmoid, training_texts, utf8
from tidepool.sources.tables import read_table

SAMPLE_PER_CLASS = 2500
TOXIC_SHARE = 0.1  # class prior where the labels cannot tell it
FEATURES = 4000
CLASSIFIERS = 5
STEMS = (4, 5)  # bytes of a word's beginning that words of one family share
THRESHOLD = 0.5

# Words are runs of digits, letters a-z and non-ASCII bytes; all else separates them.
_SEPARATE = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def features_of(text: bytes) -> set[bytes]:
    """The text's distinct words and, marked by a zero byte, the beginnings of its longer words."""
    words = set(text.lower().translate(_SEPARATE).split())
    return words.union(*({b"\0" + w[:size] for w in words if len(w) > size} for size in STEMS))


class ToxicityModel(NamedTuple):
    features: dict[bytes, int]
    weights: np.ndarray  # one column for each classifier
    biases: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic."""
        known, out = self.features, np.zeros((len(texts), len(self.biases)))
        for row, text in zip(out, texts):
            own = [known[f] for f in known.keys() & features_of(text)]
            if own:
                row += self.weights[own].sum(axis=0)
        return sigmoid(out + self.biases).mean(axis=1)


def _choose_features(toxic: list[set], unlabelled: list[set]) -> list[bytes]:
    """Features over-represented in toxic texts beyond chance, strongest first."""
    in_toxic, in_all = Counter(f for s in toxic for f in s), Counter(f for s in unlabelled for f in s)
    strength = {}
    for feature, n in in_toxic.items():
        if n < 2:
            continue
        here, there = n / len(toxic), (in_all[feature] + 1) / (len(unlabelled) + 1)
        excess = (here - there) / np.sqrt(there * (1 - min(there, 0.999)) / len(toxic))
        if excess > 3:
            strength[feature] = excess
    return sorted(strength, key=lambda f: (-strength[f], f))[:FEATURES]


class _Present(NamedTuple):
    """Which features each text has: a text and a feature for each presence."""

    count: int
    text: np.ndarray
    feature: np.ndarray

    @classmethod
    def of(cls, rows: list[np.ndarray]) -> "_Present":
        return cls(len(rows), np.repeat(np.arange(len(rows)), [*map(len, rows)]), np.concatenate(rows))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """The summed weights of each text's features."""
        return np.bincount(self.text, weights[self.feature], self.count)


def _fit(toxic: _Present, unlabelled: _Present, size: int, prior: float, steps: int = 300) -> tuple[np.ndarray, float]:
    """Adam on the non-negative positive-unlabelled risk with the sigmoid loss."""
    theta, first, second = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    theta[-1] = np.log(prior / (1 - prior))
    grad = lambda x, slope: np.append(np.bincount(x.feature, slope[x.text], size), slope.sum()) / x.count
    for step in range(1, steps + 1):
        p, u = sigmoid(toxic.sums(theta[:-1]) + theta[-1]), sigmoid(unlabelled.sums(theta[:-1]) + theta[-1])
        # Loss of calling x toxic is 1 - score for a toxic text and score for a harmless one.
        harmless = u.mean() - prior * p.mean()
        gradient = grad(unlabelled, u * (1 - u)) - prior * grad(toxic, p * (1 - p))
        gradient = -gradient if harmless < 0 else gradient - prior * grad(toxic, p * (1 - p))
        gradient[:-1] += 1e-5 * theta[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        theta -= 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def train(toxic: list[bytes], unlabelled: list[bytes], prior: float) -> ToxicityModel | None:
    """Fit from confirmed toxic texts and texts drawn from all documents.

    ``prior`` is the share of toxic texts among all documents. None without
    texts of either kind or with a prior outside 0 to 1.
    """
    if not toxic or not unlabelled or not 0 < prior < 1:
        return None
    toxic, unlabelled = [features_of(text) for text in toxic], [features_of(text) for text in unlabelled]
    rng = np.random.default_rng(3)
    chosen = _choose_features(toxic, unlabelled)
    features = {f: n for n, f in enumerate(chosen)}

    def present(rows: list[set]) -> list[np.ndarray]:
        return [np.array([features[f] for f in features.keys() & own], np.int64) for own in rows]

    positive, rest = _Present.of(present(toxic)), present(unlabelled)
    fits = []
    for _ in range(CLASSIFIERS):
        drawn = [row for row, use in zip(rest, rng.random(len(rest)) < 0.7) if use] if len(rest) > 50 else rest
        fits.append(_fit(positive, _Present.of(drawn), len(features), prior))
    return ToxicityModel(features, np.stack([w for w, _ in fits], axis=1), np.array([b for _, b in fits]))


def toxicity_score(model: ToxicityModel | None):
    """A column function from text bytes to the probability of being toxic; 0 without a model."""
    return batch_udf("double", lambda: lambda texts: pa.array(model.scores(texts) if model else np.zeros(len(texts)), pa.float64()))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Toxicity of each whole text; a null text counts as empty.

    Returns doc_id, held_out, score, predicted.
    """
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(model)(utf8("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def unlabelled_texts(docs: DataFrame, size: int) -> list[bytes]:
    """About ``size`` texts outside the held-out fifth, chosen by a hash of their id whether labelled or not."""
    usable = docs.where(F.col("doc_id").isNotNull() & ~held_out())
    draw = F.pmod(F.xxhash64("doc_id", F.lit("unlabelled")), F.lit(1 << 52)) / F.lit(float(1 << 52))
    rows = usable.where(draw < size / max(usable.count(), 1)).select("doc_id", utf8("text").alias("text"))
    return rows.toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])["text"].to_pylist()


def learn_toxicity(spark: SparkSession, base_dir: str, prior: float | None = None) -> ToxicityModel | None:
    """Train on the documents that the label table confirms as toxic and on unlabelled text.

    ``prior`` is the share of toxic texts among all documents. By default it
    is the toxic share of the labelled rows, which is right only if these were
    picked regardless of toxicity, and TOXIC_SHARE if all of them are toxic.
    """
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    if prior is None:
        share = labels.where(~held_out()).agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0]
        prior = TOXIC_SHARE if share == 1 else share or 0.0
    toxic, _, _ = training_texts(docs, labels.where("toxic = 1"), "toxic", SAMPLE_PER_CLASS)
    return train(toxic, unlabelled_texts(docs, SAMPLE_PER_CLASS), prior)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return score_toxicity(read_table(spark, base_dir, "documents"), learn_toxicity(spark, base_dir))


def without_toxic(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` without the rows whose text the model calls toxic; all columns stay."""
    return docs.where(toxicity_score(model)(utf8("text")) < THRESHOLD)
