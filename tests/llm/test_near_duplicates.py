"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np

from tidepool.llm import near_duplicates as nd


def word_runs(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def all_pairs_groups(rows):
    group = {i: i for i, _ in rows}
    sets = {i: word_runs(text) for i, text in rows}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and sets[b] and group[a] < group[b]:
                    group[b], changed = group[a], True
                elif sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[b] < group[a]:
                    group[a], changed = group[b], True
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up_rows(seed):
    rng = random.Random(seed)
    word = lambda: "w%d" % rng.randrange(500)
    passage = [word() for _ in range(30)]
    rows = [None, "", " \n\t", "one", "ONE", "one two", "a b c d e", "A b c d E", "a b c d e f", "x " * 40, "x " * 60]
    for _ in range(12):
        base = [word() for _ in range(rng.randrange(5, 120))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy if rng.random() < 0.7 else copy + passage))
            base = copy if rng.random() < 0.5 else base  # chains of links
    rng.shuffle(rows)
    return list(enumerate(rows, 100))


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nd, "TILE", 3)  # cut even small blocks into parts
    for seed in (1, 2):
        rows = made_up_rows(seed)
        docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, node string")
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.link_near_duplicates(docs).collect()}
        assert found == all_pairs_groups(rows)


def test_one_document_of_each_group_stays(spark):
    text = " ".join("w%d" % i for i in range(50))
    rows = [(1, text, "a"), (2, text + " more", "b"), (3, "other", None), (None, text, "c"), (4, None, "d"), (5, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 3, None, 4, 5}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nd.link_near_duplicates(docs).count() == 0


def test_tree_never_loses_a_similar_pair():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**63, (40, 300), dtype=np.uint64)
    sets = [np.unique(np.concatenate([row[:rng.integers(230, 300)], rng.integers(0, 2**63, 20, dtype=np.uint64)])) for row in base for _ in range(5)]
    vectors = np.stack([np.bincount((s >> np.uint64(59)).astype(np.int64), minlength=nd.GROUPS) for s in sets])
    sizes = np.array([len(s) for s in sets])
    tree = nd.CountTree(vectors, sizes)
    compared = 0
    for i, own in enumerate(sets):
        near = set(tree.search(vectors[i], sizes[i]).tolist())
        compared += len(near)
        for j, other in enumerate(sets):
            shared = len(np.intersect1d(own, other))
            if 100 * shared >= nd.PERCENT * (len(own) + len(other) - shared):
                assert j in near
    assert compared < len(sets) ** 2


def test_odd_counts_never_rule_out_a_similar_pair():
    draw = np.random.default_rng(1)
    for size in (1, 7, 60, 900):
        for changed in range(0, size // 4 + 2):
            own = np.unique(draw.integers(0, 2**64, size, dtype=np.uint64))
            other = np.unique(np.concatenate([own[changed:], draw.integers(0, 2**64, changed // 2, dtype=np.uint64)]))
            shared = len(np.intersect1d(own, other))
            if 100 * shared >= 75 * (len(own) + len(other) - shared):
                a, b = (np.frombuffer(nd.odd_counts(x), np.uint64) for x in (own, other))
                assert nd.few_differ(a, len(own), b, len(other))


def test_long_odd_counts_rule_out_only_dissimilar_pairs():
    draw = np.random.default_rng(8)
    for size in (500, 513, 900, 1024, 1100, 5000):
        own = np.unique(draw.integers(0, 2**63, size, dtype=np.uint64))
        for kept in (0.76, 0.86, 1.0):  # of either set, with sizes on both sides of a power of two
            other = np.unique(np.concatenate([own[:int(kept * len(own))], draw.integers(0, 2**63, int((1 - kept) * len(own)), dtype=np.uint64)]))
            shared = len(np.intersect1d(own, other))
            near = nd.long_few_differ(nd.long_odd_counts(own), len(own), nd.long_odd_counts(other), len(other))
            assert near or 100 * shared < nd.PERCENT * (len(own) + len(other) - shared)
            assert near or kept < 0.86
        stranger = np.unique(draw.integers(0, 2**63, size, dtype=np.uint64))
        assert size < 513 or not nd.long_few_differ(nd.long_odd_counts(own), len(own), nd.long_odd_counts(stranger), len(stranger))
