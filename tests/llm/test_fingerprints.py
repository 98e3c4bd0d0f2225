"""Fingerprints against the similarity they estimate; all texts are made up for the tests."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import fingerprints
from tidepool.llm.fingerprints import SAMPLES, fingerprint, likeness, samples


def jaccard(a: str, b: str) -> float:
    x, y = Counter(a.split()), Counter(b.split())
    return sum((x & y).values()) / sum((x | y).values())


def test_equal_samples_estimate_generalised_jaccard():
    draw = np.random.default_rng(5)
    errors = []
    for share in np.linspace(0, 1, 60):
        words = [f"w{i} {share}".replace(" ", "/") for i in range(40)]  # words of their own have draws of their own
        a = [words[i] for i in draw.geometric(0.1, 300) % 40]
        b = [w if draw.random() < share else words[draw.integers(40)] for w in a]
        same = np.mean(samples(" ".join(a).encode()) == samples(" ".join(b).encode()))
        errors.append(same - jaccard(" ".join(a), " ".join(b)))
    assert np.std(errors) < 0.055 and abs(np.mean(errors)) < 0.02


def test_samples_do_not_depend_on_how_many_words_are_compared_at_a_time(monkeypatch):
    text = " ".join(f"w{j % 150}" for j in range(400)).encode()
    whole = samples(text).tolist()
    monkeypatch.setattr(fingerprints, "BLOCK", 16)
    assert samples(text).tolist() == whole


def test_odd_texts(spark):
    texts = [None, "", " \n\t", "one", "one", "two", "a b a", "a\0b ☃", "long " * 200_000 + "end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("samples", F.lit("clash"))
    rows = [r.print for r in docs.select("*", fingerprint("text").alias("print")).orderBy("doc_id").collect()]
    assert {len(r) for r in rows} == {2 * SAMPLES} and rows[0] == rows[1] == rows[2] == bytes(2 * SAMPLES)
    assert rows[3] == rows[4] != rows[5]
    pairs = spark.createDataFrame([(rows[0], rows[1]), (rows[0], rows[3]), (rows[3], rows[4]), (None, rows[3])], "a binary, b binary")
    assert [r[0] for r in pairs.select(likeness("a", "b")).collect()] == [1.0, 0.0, 1.0, None]
    assert docs.limit(0).select(fingerprint("text")).count() == 0


@pytest.mark.parametrize("words", [10, 5000])
def test_a_half_changed_text_is_a_third_alike(words):
    half = [f"w{i}" for i in range(words)]
    a, b = half + [f"a{i}" for i in range(words)], half + [f"b{i}" for i in range(words)]
    same = np.mean(samples(" ".join(a).encode()) == samples(" ".join(b).encode()))
    assert abs(same - 1 / 3) < 0.15
