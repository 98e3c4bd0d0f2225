"""Vectors compressed to a few small codes: each part of a vector becomes the index of its nearest codebook entry.

The nearest entry is found by walking between entries. Every entry keeps the
others sorted by their distance from it. A search reads the list of its current
entry, skips entries it has marked, and jumps to the list of any nearer one. It
ends where the list's distances pass twice the current distance, since no entry
beyond can be nearer. All arithmetic is on whole numbers, so codes do not depend
on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidepool.llm.texts import stored
from tidepool.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096  # a component is stored as a whole number of this fraction
LARGEST = 1 << 28  # larger whole numbers are held at this, so sums of squares fit 64 bits
BROADCAST_LABELS = 100_000  # a table of more labels is joined by shuffling


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding and label of rows whose vector holds only finite numbers, as many as the first vector by id."""
    rows = vectors.select("vec_id", "embedding", "label").where(
        F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False))) & (F.size("embedding") > 0))
    first = rows.orderBy("vec_id").select(F.size("embedding")).first()
    return rows.where(F.size("embedding") == (first[0] if first else 0))


def as_parts(column: pa.Array, parts: int = PARTS) -> np.ndarray:
    """Whole numbers of each vector, cut into equal parts; zeros fill up a length that does not divide."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    whole = np.clip(np.floor(SCALE * values), -LARGEST, LARGEST).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts))).reshape(len(column), parts, -1)


class NeighbourLists:
    """One part's codebook with each entry's others in order of distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.gaps = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)  # squared distances
        self.order = np.argsort(self.gaps, axis=1, kind="stable")

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each point's nearest entry, the lower of equals, and the squared distance. All points search at once."""
        n, size = len(points), len(self.entries)
        best, place = np.zeros(n, np.int64), np.zeros(n, np.int64)
        distance = ((points - self.entries[0]) ** 2).sum(axis=1)
        marked = np.zeros((n, size), bool)
        marked[:, 0] = True
        active = np.arange(n)
        while len(active):
            entry = self.order[best[active], place[active]]
            within = self.gaps[best[active], entry] <= 4 * distance[active]  # twice the distance, squared
            active, entry = active[within], entry[within]
            place[active] += 1
            new = ~marked[active, entry]
            at, entry = active[new], entry[new]
            marked[at, entry] = True
            found = ((points[at] - self.entries[entry]) ** 2).sum(axis=1)
            nearer = (found < distance[at]) | (found == distance[at]) & (entry < best[at])
            at, entry = at[nearer], entry[nearer]
            best[at], distance[at], place[at] = entry, found[nearer], 0
            active = active[place[active] < size]
        return best, distance


def _assign(codebooks: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries and squared distances of all parts, one column a part."""
    found = [NeighbourLists(own).nearest(points[:, part]) for part, own in enumerate(codebooks)]
    return tuple(np.stack(side, axis=1) for side in zip(*found))


def _part_sums(codebooks: np.ndarray):
    """Per task: for every entry, how many parts chose it and their sum."""
    parts, size, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, size), np.int64), np.zeros((parts, size, width), np.int64)
        for batch in batches:
            if len(batch):
                points = as_parts(batch["embedding"], parts)
                chosen, _ = _assign(codebooks, points)
                for part in range(parts):
                    counts[part] += np.bincount(chosen[:, part], minlength=size)
                    np.add.at(sums[part], chosen[:, part], points[:, part])
        used = np.argwhere(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used[:, 0], pa.int32()), pa.array(used[:, 1], pa.int32()), pa.array(counts[tuple(used.T)]),
             pa.array(list(sums[tuple(used.T)]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

    return run


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks by part, entry and component, or None without vectors.

    ``vectors`` comes from ``whole_vectors``. Entries begin as the parts of the
    lowest ids, fewer if there are fewer vectors. Each round replaces every
    entry in use by the mean of its parts, rounded down. Tasks send only their
    sums, so the driver sees parts * entries rows a round.
    """
    first = vectors.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(first):
        return None
    codebooks = as_parts(first, parts).swapaxes(0, 1)
    for _ in range(rounds):
        sums = vectors.select("embedding").mapInArrow(_part_sums(codebooks), "part int, entry int, n long, total array<long>")
        means = sums.groupBy("part", "entry").agg(
            F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[i]) for i in range(codebooks.shape[2]))).alias("total"))
        codebooks = codebooks.copy()
        for row in means.collect():
            codebooks[row.part, row.entry] = np.array(row.total, np.int64) // row.n
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """vec_id, label, code (two hex digits for each part's entry) and error (squared distances summed over parts)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, distance = _assign(codebooks, as_parts(batch["embedding"], len(codebooks))) if len(batch) else (np.empty((0, 1)),) * 2
            codes = [row.tobytes().hex() for row in chosen.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(codes, pa.string()),
                                              pa.array(distance.sum(axis=1).astype(np.int64))], ["vec_id", "label", "code", "error"])

    schema = StructType([vectors.schema["vec_id"], vectors.schema["label"], StructField("code", StringType()), StructField("error", LongType())])
    return vectors.mapInArrow(run, schema)


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Codes of all whole vectors, with each code's error beside that of all vectors of its label.

    ``vectors`` needs vec_id, embedding and label; other columns are ignored.
    Rows whose vector is null, empty or of another length than the first, or
    holds a null or a number that is not finite, are left out. Repeated rows
    count and stay; null labels are one label. An empty table gives no rows.

    Returns vec_id, code, error, label_error, codebooks_sha256.
    """
    rows = whole_vectors(vectors)
    codebooks = learn_codebooks(rows)
    if codebooks is None:
        codebooks = np.zeros((PARTS, 1, 1), np.int64)
    codes = stored(encode_vectors(rows, codebooks), "vector-codes")
    sums = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    if sums.count() <= BROADCAST_LABELS:
        sums = F.broadcast(sums)
    return codes.join(sums, codes["label"].eqNullSafe(sums["of"])).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of every whole vector of the embeddings table."""
    return compress_vectors(read_table(spark, base_dir, "embeddings"))
