"""Vector codes against a plain search of every entry; all vectors are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import vector_codes
from tidepool.llm.vector_codes import NeighbourLists, codebook_digest, compress_vectors


@pytest.mark.parametrize("size, spread", [(1, 5), (2, 3), (16, 2), (16, 50), (200, 9)])
def test_search_finds_the_nearest_entry_and_the_lower_of_equals(size, spread):
    draw = np.random.default_rng(size + spread)
    entries, points = draw.integers(-spread, spread, (size, 3)), draw.integers(-spread, spread, (500, 3))  # small numbers give many ties
    index, distance = NeighbourLists(entries).nearest(points)
    every = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (index == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def plain_codes(rows):
    """The same codes with Python's whole numbers, one vector at a time."""
    whole = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
                   if v and None not in v and all(map(math.isfinite, v)) and len(v) == 16)
    cut = [[v[p:p + 2] for p in range(0, 16, 2)] for _, v, _ in whole]
    books = [[v[p] for v in cut[:16]] for p in range(8)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(books[p]))

    for _ in range(6):
        found = [[nearest(p, v[p])[1] for p in range(8)] for v in cut]
        for p in range(8):
            for e in range(len(books[p])):
                own = [v[p] for v, f in zip(cut, found) if f[p] == e]
                if own:
                    books[p] = [*books[p][:e], [sum(x) // len(own) for x in zip(*own)], *books[p][e + 1:]]
    out, labels = [], {}
    for (i, _, label), v in zip(whole, cut):
        found = [nearest(p, v[p]) for p in range(8)]
        error = sum(d for d, _ in found)
        labels[label] = labels.get(label, 0) + error
        out.append((i, "".join(f"{e:02x}" for _, e in found), error, label))
    digest = codebook_digest(np.array(books))
    return sorted((i, code, error, labels[label], digest) for i, code, error, label in out)


@pytest.mark.parametrize("broadcast", [0, 100])
def test_codes_equal_those_of_a_plain_search(spark, monkeypatch, broadcast):
    monkeypatch.setattr(vector_codes, "BROADCAST_LABELS", broadcast)
    draw = np.random.default_rng(3)
    rows = [(int(i), [float(x) for x in np.float32(draw.normal(0, 0.1, 16))], None if i % 7 == 0 else int(i % 5)) for i in draw.permutation(300)]
    rows += [rows[0], (301, None, 1), (302, [], 1), (303, [None] + [0.0] * 15, 1), (304, [math.nan] * 16, 1), (305, [math.inf] * 16, 1), (306, [0.5] * 9, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("code", F.lit("clash"))
    assert sorted(map(tuple, compress_vectors(table.repartition(5)).collect())) == plain_codes(rows)


def test_few_and_no_vectors(spark):
    rows = [(1, [0.5] * 3, None), (2, [-3e30] * 3, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert {(r.vec_id, r.error, r.label_error) for r in compress_vectors(table).collect()} == {(1, 0, 0), (2, 0, 0)}
    assert compress_vectors(table.limit(0)).count() == 0
