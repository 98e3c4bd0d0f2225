"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1, drawn by its code point. The vectors of three letters in
a row, permuted by their place, are bound by multiplication into a trigram
vector; a text's vector bundles its trigrams. A language's prototype bundles
sample texts of that language, and a text gets the language of the prototype
with the largest cosine.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.texts import batch_udf, held_out, mix, training_texts, utf8
from tidepool.sources.tables import read_table

DIMENSIONS = 512
TRIGRAMS_AT_A_TIME = 4096  # bound at once, so a long text with many letters needs little memory
SAMPLE_PER_LANGUAGE = 1500
NO_LETTERS = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)


def letter_vectors(points: np.ndarray) -> np.ndarray:
    """A row of +1 and -1 for each code point; 0 stands for a gap between words."""
    words = DIMENSIONS // 64
    seeds = points.astype(np.uint64)[:, None] * np.uint64(words) + np.arange(1, words + 1, dtype=np.uint64)
    return np.unpackbits(mix(mix(seeds)).astype("<u8").view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def text_vector(text: str) -> np.ndarray | None:
    """The bundle of a text's trigrams, each weighted by the root of its count; None without a letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    points = np.concatenate(([0], np.where(_letters()[points], points, 0), [0])).astype(np.int64)
    points = points[np.concatenate(([True], (points[1:] != 0) | (points[:-1] != 0)))]
    if not points.any():
        return None
    codes, counts = np.unique(points[:-2] << 42 | points[1:-1] << 21 | points[2:], return_counts=True)
    places = np.stack([codes >> 42, codes >> 21 & 0x1FFFFF, codes & 0x1FFFFF])
    used = np.unique(places)
    own = letter_vectors(used)
    first, second = np.roll(own, 2, axis=1), np.roll(own, 1, axis=1)
    a, b, c = np.searchsorted(used, places)
    weights, vector = np.sqrt(counts, dtype=np.float32), np.zeros(DIMENSIONS, np.float32)
    for at in range(0, len(codes), TRIGRAMS_AT_A_TIME):
        part = slice(at, at + TRIGRAMS_AT_A_TIME)
        vector += weights[part] @ (first[a[part]] * second[b[part]] * own[c[part]]).astype(np.float32)
    return vector / max(np.linalg.norm(vector), 1e-9)


def learn_prototypes(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and their unit prototypes, from about ``per_language`` texts of each.

    Texts come from ``docs`` rows with a non-null ``lang`` outside the held-out fifth.
    """
    texts, languages, _ = training_texts(docs, docs, "lang", per_language)
    sums: dict[str, np.ndarray] = {}
    for text, language in zip(texts, languages):
        vector = text_vector(text.decode("utf-8", "replace"))
        if vector is not None:
            sums[language] = sums.get(language, 0) + vector
    names = sorted(sums)
    if not names:
        return [], np.empty((0, DIMENSIONS), np.float32)
    matrix = np.stack([sums[n] / np.linalg.norm(sums[n]) for n in names])
    return [str(n) for n in names], matrix.astype(np.float32)


def predict_languages(docs: DataFrame, languages: list[str], prototypes: np.ndarray) -> DataFrame:
    """The best language of each whole text and its cosine.

    A null text, one without a letter, or having no prototypes gives ``und``
    with score 0. Repeated rows each have their row, an empty table gives none,
    and other columns are ignored. Returns doc_id, held_out, lang_pred, score.
    """
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    def predict(texts: list[bytes]) -> pa.Array:
        rows = []
        for text in texts:
            vector = text_vector(text.decode("utf-8", "replace")) if languages else None
            if vector is None:
                rows.append({"lang_pred": NO_LETTERS, "score": 0.0})
            else:
                cosines = prototypes @ vector
                best = int(cosines.argmax())
                rows.append({"lang_pred": languages[best], "score": float(min(max(cosines[best], 0.0), 1.0))})
        return pa.array(rows, kind)

    found = batch_udf("lang_pred string, score double", lambda: predict)(utf8("text"))
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the documents' own language tags."""
    docs = read_table(spark, base_dir, "documents")
    return predict_languages(docs, *learn_prototypes(docs))
