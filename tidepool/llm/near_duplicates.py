"""Documents that share most of their five-word runs, found through trees of count vectors.

A text is the set of its distinct shingles, runs of five words. Two sets that
are similar enough must share one of the first shingles of each in any common
order, so documents meet in blocks of such a shingle; the order puts shingles
that are common in the corpus last, which keeps blocks small.

A block's lowest and highest member are compared with all others, which joins
groups of copies at the cost of their size, not of its square. Blocks that
still hold several components are searched in full: shingles are hashed into
groups, the group counts are points of an R-tree, and the sum of coordinate
minima bounds how many shingles two points can share. Whether the counts of many
finer groups are odd or even bounds how many they do not share. Surviving pairs
are verified on their whole sets. A first search offers only each member's
likeliest partner, which joins most of what belongs together; the second offers
every pair of the components then left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tidepool.llm.components import connected_components
from tidepool.llm.texts import batch_udf, run_hashes, stored, utf8
from tidepool.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 75
GROUPS = 32  # coordinates of a count vector
FINE_GROUPS = 1024  # groups of which only odd or even counts are kept
CELLS = 1 << 21  # counters of shingle frequency; they only order shingles
SEGMENT = 1 << 16
TILE = 2000  # members of a block searched together
FANOUT = 16
SET_COLUMNS = ["doc_id", "text_key", "node", "n", "vector", "odd", "long_odd", "segment", "counts"]


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word runs; a shorter text is one run."""
    words = text.lower().split()  # A-Z only; splits at the six ASCII spaces
    return np.unique(run_hashes(words, min(SHINGLE_WORDS, len(words)))) if words else np.empty(0, np.uint64)


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(CELLS - 1)).astype(np.int64)


def _read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, then the task's shingle counters in segments."""
    counts, segments = np.zeros(CELLS, np.uint32), CELLS // SEGMENT
    for batch in batches:
        rows = []
        for text in batch["text"]:
            own = shingles(text.as_py())
            np.add.at(counts, _cells(own), 1)
            rows.append((set_id(own), len(own), np.bincount((own >> np.uint64(59)).astype(np.int64), minlength=GROUPS).astype("<u4").tobytes(),
                         odd_counts(own), long_odd_counts(own)))
        columns = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 5, (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], *columns, pa.nulls(len(batch), pa.int32()), pa.nulls(len(batch), pa.binary())], SET_COLUMNS)
    parts = {k: part.astype(np.min_scalar_type(part.max())).tobytes()  # mostly one byte a counter; its size follows from the length
             for k, part in enumerate(counts.reshape(segments, SEGMENT)) if part.any()}
    if parts:
        empty = [pa.nulls(len(parts), column.type) for column in (batch["doc_id"], batch["text_key"], *columns)]
        yield pa.RecordBatch.from_arrays([*empty, pa.array([*parts], pa.int32()), pa.array([*parts.values()], pa.binary())], SET_COLUMNS)


def _add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.frombuffer(row["counts"], f"u{len(row['counts']) // SEGMENT}")
            sums[row["segment"]] = sums.get(row["segment"], 0) + counts.astype(np.uint64)
    for k, part in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([part.tobytes()], pa.binary())], ["segment", "counts"])


def _commonness(counters: DataFrame) -> np.ndarray:
    """For each cell, the power of two by which its shingles exceed the usual count; CELLS bytes."""
    sums = counters.repartition(16, "segment").mapInArrow(_add_cells, "segment int, counts binary").toArrow()
    counts = np.zeros((CELLS // SEGMENT, SEGMENT))
    for k, part in zip(sums["segment"].to_pylist(), sums["counts"].to_pylist()):
        counts[k] = np.frombuffer(part, np.uint64)
    return np.log2(np.maximum(counts.ravel() / max(2 * np.median(counts), 1), 1)).astype(np.uint8)


def _sets(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Each document's set (its id, which equal sets share, size and count vectors), and how common shingles are."""
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL("text_key long, node long, n long, vector binary, odd binary, long_odd binary, segment int, counts binary")])
    rows = stored(docs.select("doc_id", F.xxhash64("text").alias("text_key"), utf8("text").alias("text")).mapInArrow(_read_sets, schema), "shingle-sets")
    return rows.where("segment is null").drop("segment", "counts"), _commonness(rows.where("segment is not null").select("segment", "counts"))


def _filed(docs: DataFrame, commonness: np.ndarray) -> DataFrame:
    """Sets under each of their rarest shingles, as many as one of which any similar set must share. Equal sets of a task are filed once."""
    common = docs.sparkSession.sparkContext.broadcast(commonness)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = set()
        for batch in batches:
            keys, nodes = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for text in batch.column(0):
                own = shingles(text.as_py())
                node = set_id(own)
                if len(own) and node not in met:
                    met.add(node)
                    first = len(own) - (PERCENT * len(own) + 99) // 100 + 1
                    keys.append(own[np.lexsort((own, common.value[_cells(own)]))[:first]].view(np.int64))
                    nodes.append(np.full(first, node))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(nodes))], ["key", "node"])

    return docs.select(utf8("text").alias("text")).mapInArrow(run, "key long, node long")


def set_id(own: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)


def odd_counts(own: np.ndarray, groups: int = FINE_GROUPS) -> bytes:
    """One bit for each fine group, set where the group holds an odd number of the set's shingles."""
    return np.packbits(np.bincount((own >> np.uint64(32)).astype(np.int64) & groups - 1, minlength=groups) & 1).tobytes()


def long_odd_counts(own: np.ndarray) -> bytes:
    """The same for as many groups as a large set needs, two for each shingle at least; nothing for a smaller set."""
    return odd_counts(own, 1 << (2 * len(own) - 1).bit_length()) if 2 * len(own) > FINE_GROUPS else b""


def long_few_differ(a: bytes, size_a: int, b: bytes, size_b: int) -> bool:
    """``few_differ`` for two large sets; true if either is small. Halves of the longer counts are merged until both are as long."""
    if not a or not b:
        return True
    a, b = (np.frombuffer(x, np.uint64) for x in sorted((a, b), key=len))
    while len(b) > len(a):
        b = b[:len(b) // 2] ^ b[len(b) // 2:]
    return (100 + PERCENT) * int(np.bitwise_count(a ^ b).sum(dtype=np.int64)) <= (100 - PERCENT) * (size_a + size_b)


def _bits(odd: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(odd.to_pylist()), np.uint64).reshape(-1, FINE_GROUPS // 64)


def _differing(odd_a: np.ndarray, odd_b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(odd_a ^ odd_b).sum(axis=-1, dtype=np.int64)


def few_differ(odd_a: np.ndarray, sizes_a: np.ndarray, odd_b: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """Whether two sets may be similar enough: each differing bit stands for a shingle that one of them lacks."""
    return (100 + PERCENT) * _differing(odd_a, odd_b) <= (100 - PERCENT) * (sizes_a + sizes_b)


def _blocks(docs: DataFrame, commonness: np.ndarray) -> DataFrame:
    """Members of every block of two or more; of blocks with the same members, one.

    Most shingles stand in one set only. They are dropped where they meet,
    after a single shuffle, and only the others are written.
    """
    key = Window.partitionBy("key")
    shared = _filed(docs, commonness).select("key", "node", F.min("node").over(key).alias("low"), F.max("node").over(key).alias("high")).where("low < high")
    rows = stored(shared.distinct(), "shingle-blocks")
    blocks = (rows.groupBy("key", "low", "high").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("mark"))
              .groupBy("low", "high", "members", "mark").agg(F.min("key").alias("key")).select("key", "members"))
    return rows.join(blocks, "key")


class CountTree:
    """A packed R-tree of count vectors.

    A box keeps its upper corner and its least set size, which is all that the
    bound on shared shingles needs.
    """

    def __init__(self, vectors: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((*vectors.T[:4], sizes))
        self.levels = [(vectors[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > FANOUT:
            corners, least = self.levels[-1]
            starts = np.arange(0, len(least), FANOUT)
            self.levels.append((np.maximum.reduceat(corners, starts), np.minimum.reduceat(least, starts)))

    def search(self, vector: np.ndarray, size: int) -> np.ndarray:
        """Places of the points that may be similar enough to the given one."""
        at = np.arange(len(self.levels[-1][1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            corners, least = self.levels[depth]
            shared = np.minimum(corners[at], vector).sum(axis=1, dtype=np.int64)
            # shared / (size + other - shared) must reach PERCENT / 100.
            at = at[(100 + PERCENT) * shared >= PERCENT * (size + least[at])]
            if depth:
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = at[at < len(self.levels[depth - 1][1])]
        return self.order[at]


def _search_tile(tile: pa.Table, likeliest: bool) -> pa.Table:
    """Pairs of a tile's members in different components that the tree cannot rule out; if ``likeliest``, one for each member at most."""
    vectors = np.frombuffer(b"".join(tile["vector"].to_pylist()), "<u4").reshape(-1, GROUPS)
    odd, long_odd = _bits(tile["odd"]), tile["long_odd"].to_pylist()
    node, size, component, part = (tile[c].to_numpy() for c in ("node", "n", "component", "part"))
    left, right = np.flatnonzero(part == part.min()), np.flatnonzero(part == part.max())
    tree, pairs = CountTree(vectors[right], size[right]), []
    for i in left:
        near = right[tree.search(vectors[i], size[i])]
        near = near[component[near] != component[i]]
        near = near[few_differ(odd[near], size[near], odd[i], size[i])]
        near = near[[long_few_differ(long_odd[i], size[i], long_odd[j], size[j]) for j in near]] if long_odd[i] else near
        if likeliest and len(near):
            near = near[[np.argmin(_differing(odd[near], odd[i]) / (size[near] + size[i]))]]
        pairs.append(np.stack([np.minimum(node[near], node[i]), np.maximum(node[near], node[i])]))
    a, b = np.unique(np.concatenate(pairs, axis=1), axis=1)
    return pa.table({"a": a, "b": b})


def _tree_pairs(blocks: DataFrame, nodes: DataFrame, components: DataFrame, likeliest: bool) -> DataFrame:
    """Candidate pairs from the blocks that hold more than one component: all, or each member's likeliest.

    A large block is cut into parts, and each pair of parts is a tile of its own.
    """
    placed = (blocks.where("members > 2").select("key", "node", "members").join(components, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    mixed = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("key")
    parts = F.ceil(F.col("members") / TILE)
    tiles = (placed.join(mixed, "key").join(nodes.select("node", "n", "vector", "odd", "long_odd"), "node")
             .withColumn("part", F.pmod(F.xxhash64("node"), parts))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
             .withColumn("x", F.least("part", "other")).withColumn("y", F.greatest("part", "other")))
    # A tile of two parts whose rows all fall in one has no pair that the part's own tile lacks.
    return tiles.groupBy("key", "x", "y").applyInArrow(lambda tile: _search_tile(tile, likeliest), "a long, b long").distinct()


def may_match(vectors_a: np.ndarray, sizes_a: np.ndarray, vectors_b: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """Whether the sum of coordinate minima allows enough shared shingles, row by row."""
    shared = np.minimum(vectors_a, vectors_b).sum(axis=1, dtype=np.int64)
    return (100 + PERCENT) * shared >= PERCENT * (sizes_a + sizes_b)


@F.arrow_udf(BooleanType())
def _bounded(a: pa.Array, b: pa.Array) -> pa.Array:
    n_a, n_b = (x.field("n").to_numpy(zero_copy_only=False) for x in (a, b))
    vector_a, vector_b = (np.frombuffer(b"".join(x.field("vector").to_pylist()), "<u4").reshape(-1, GROUPS) for x in (a, b))
    near = may_match(vector_a, n_a, vector_b, n_b) & few_differ(_bits(a.field("odd")), n_a, _bits(b.field("odd")), n_b)
    long_a, long_b = a.field("long_odd"), b.field("long_odd")
    for i in np.flatnonzero(near):
        near[i] = long_few_differ(long_a[i].as_py(), n_a[i], long_b[i].as_py(), n_b[i])
    return pa.array(near)


@F.arrow_udf(BooleanType())
def _similar(text_a: pa.Array, text_b: pa.Array) -> pa.Array:
    """Whether the whole sets of two texts are similar enough. Rows come sorted by the first text, so its set is kept."""
    out, last, own = [], None, None
    for a, b in zip(text_a, text_b):
        a, b = a.as_py(), b.as_py()
        if a != last:
            last, own = a, shingles(a)
        other = shingles(b)
        shared = len(np.intersect1d(own, other, assume_unique=True))
        out.append((100 + PERCENT) * shared >= PERCENT * (len(own) + len(other)))
    return pa.array(out, pa.bool_())


def _verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs whose whole sets are similar enough, read from one text of each node."""
    pairs = stored(pairs, "shingle-pairs")
    wanted = nodes.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi").select("node", "sample.*")
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    same = rows["text_key"].eqNullSafe(wanted["text_key"]) & rows["doc_id"].eqNullSafe(wanted["doc_id"])
    texts = rows.join(wanted, same).select("node", utf8("text").alias("text")).groupBy("node").agg(F.first("text").alias("text"))
    return stored(pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
                  .join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                  .where(_similar("text_a", "text_b")).select("a", "b"), "links")


def _end_pairs(blocks: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each block's lowest and highest member with all others, as far as their count vectors allow."""
    pairs = (blocks.select(F.explode(F.array("low", "high")).alias("end"), "node").where("end <> node")
             .select(F.least("end", "node").alias("a"), F.greatest("end", "node").alias("b")).distinct())
    a, b = (nodes.select(F.col("node").alias(x), F.struct("n", "vector", "odd", "long_odd").alias(f"set_{x}")) for x in "ab")
    return pairs.join(b, "b").join(a, "a").where(_bounded("set_a", "set_b")).select("a", "b")


def link_near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near duplicates of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row for each row of ``docs``: doc_id, n_shingles and component_id, the
    smallest id that links lead to. Null, empty and blank texts have no
    shingles and stand alone. A group without any id has a null component.
    """
    points, commonness = _sets(docs)
    nodes = stored(points.where("n > 0").groupBy("node").agg(
        F.min("doc_id").alias("least_id"), F.min(F.struct("doc_id", "text_key")).alias("sample"),
        F.first("n").alias("n"), F.first("vector").alias("vector"), F.first("odd").alias("odd"), F.first("long_odd").alias("long_odd")), "shingle-nodes")
    blocks = stored(_blocks(docs, commonness), "shingle-blocks")
    links = _verified(_end_pairs(blocks, nodes), docs, nodes)
    components = stored(connected_components(links), "components")
    for likeliest in (True, False):
        more = _verified(_tree_pairs(blocks, nodes, components, likeliest), docs, nodes)
        if not more.isEmpty():
            joined = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
            components = stored(connected_components(joined.unionAll(more)), "components")
    grouped = nodes.select("node", "least_id").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = grouped.join(least, "component").select("node", "component_id")
    alone = points.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return points.where("n > 0").select("doc_id", "node", F.col("n").alias("n_shingles")).join(named, "node").drop("node").unionAll(alone)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, that of the smallest id; all columns stay. Rows without an id stay."""
    dropped = stored(link_near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return link_near_duplicates(read_table(spark, base_dir, "documents"))
