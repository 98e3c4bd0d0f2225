"""Exact duplicates of texts, found with Bloom filters so that unique rows never shuffle.

The first pass over the texts' digests marks filter positions hit once and
positions hit again. A text can only have a copy when every position of its
digest was hit again; in the second pass those rows alone are grouped by
digest, and all others pass straight through. Digests are split into as many
ranges as keep each range's filter small enough to broadcast, and rows are filed
by range, so the filters work alike at every size and each row is read once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.texts import batch_udf, stored, utf8
from tidepool.sources.tables import read_table

BITS_PER_TEXT = 12  # lets at most one unique row in a hundred into the shuffle
FILTER_BITS = 1 << 29  # of a range at most; 64 MiB are broadcast
SEGMENT_BITS = 1 << 19
PROBES = 4
HOT_GROUPS = 1000  # the most groups that can each hold over a thousandth of all rows


def text_digest(texts: Column) -> Column:
    """SHA-256 of text bytes with A-Z in lower case."""

    def digests(texts: list[bytes]) -> pa.Array:
        return pa.array([hashlib.sha256(t.lower()).digest() for t in texts], pa.binary())  # bytes.lower() changes A-Z only

    return batch_udf("binary", lambda: digests)(texts)


def _positions(digests: list[bytes], bits: int) -> np.ndarray:
    """PROBES filter positions of each digest, one row per digest."""
    words = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)
    return (words[:, :PROBES] & np.uint64(bits - 1)).astype(np.int64)


def _mark(bits: int):
    """For each batch, the filter positions it hits and those it hits again, in segments of the filter."""
    size = min(bits, SEGMENT_BITS)

    def parts(at: np.ndarray) -> list[bytes]:
        return [part.tobytes() for part in np.split((at % size).astype("<u4"), np.searchsorted(at, np.arange(size, bits, size)))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at, counts = np.unique(_positions(batch.column(0).to_pylist(), bits), return_counts=True)
                rows = [(k, hit, again) for k, (hit, again) in enumerate(zip(parts(at), parts(at[counts > 1]))) if hit]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                                                 ["segment", "hit", "again"])

    return run


def _merge(size: int):
    """Positions hit again, by one batch or by two, as one bit each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for segment, *places in zip(*(column.to_pylist() for column in batch.columns)):
                at, twice = (np.frombuffer(p, "<u4") for p in places)
                if segment not in merged:
                    merged[segment] = np.zeros(size, bool), np.zeros(size, bool)
                hit, again = merged[segment]
                again[at] |= hit[at]
                again[twice] = True
                hit[at] = True
        for segment, (_, again) in merged.items():
            yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([np.packbits(again).tobytes()], pa.binary())],
                                             ["segment", "again"])

    return run


def repeated_filter(digests: DataFrame, rows: int):
    """A column function that is false only for digests that occur once in the column ``digest`` of about ``rows`` rows."""
    bits = min(FILTER_BITS, max(1 << 16, 1 << (rows * BITS_PER_TEXT).bit_length()))
    size = min(bits, SEGMENT_BITS)
    merged = (digests.select("digest").mapInArrow(_mark(bits), "segment int, hit binary, again binary")
              .repartition(min(bits // size, 256), "segment").mapInArrow(_merge(size), "segment int, again binary").toArrow())
    again = np.zeros((bits // size, size // 8), np.uint8)
    for segment, part in zip(merged["segment"].to_pylist(), merged["again"].to_pylist()):
        again[segment] = np.frombuffer(part, np.uint8)
    shared = digests.sparkSession.sparkContext.broadcast(again.ravel())

    def look_up(digests: list[bytes]) -> pa.Array:
        if not digests:
            return pa.array([], pa.bool_())
        at = _positions(digests, bits)
        return pa.array(((shared.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=1))

    return batch_udf("boolean", lambda: look_up)


def _with_repeated(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` (with a column ``digest``) and whether each digest may occur twice."""
    ranges = -(-count * BITS_PER_TEXT // FILTER_BITS) or 1
    filed = stored(rows.withColumn("range", (F.crc32("digest") % ranges).cast("int")), "text-digests", "range")
    marked = []
    for k in range(ranges):
        own = filed.where(F.col("range") == k).drop("range")
        marked.append(own.withColumn("repeated", repeated_filter(own, count // ranges)("digest")))
    return reduce(DataFrame.unionAll, marked)


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document with the copy that stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts
    are equal when their bytes are after lower-casing A-Z; null counts as
    empty. The largest ``doc_id`` of equal texts stays. Repeated rows each
    count towards ``group_size`` and keep their own row here. An id that is
    null never stays beside one that is not.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    count = docs.count()
    marked = _with_repeated(docs.select("doc_id", text_digest(utf8("text")).alias("digest")), count)
    again = marked.where("repeated").select("doc_id", "digest")
    groups = stored(again.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "text-groups")
    # Rows of the few largest groups meet them by broadcast, so no task gets a whole large group.
    hot = F.col("group_size") > count // HOT_GROUPS
    large = F.broadcast(groups.where(hot))
    grouped = again.join(large, "digest").unionByName(
        again.join(large.select("digest"), "digest", "left_anti").join(groups.where(~hot), "digest"))
    once = marked.where("not repeated").select("doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    both = grouped.unionByName(once)
    return both.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                       F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, that of the largest ``doc_id``; all columns stay.

    Rows repeated in full, id included, leave one row. Only rows whose text may
    occur twice are shuffled, and equal ones are reduced before the shuffle.
    """
    # Inner names cannot clash with the documents' own columns.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), text_digest(utf8("text")).alias("digest"))
    rows = _with_repeated(rows, docs.count())
    first = (rows.where("repeated").groupBy("digest")
             .agg(F.max_by("row", F.struct(F.col("row.doc_id"))).alias("row")).select("row"))
    return rows.where("not repeated").select("row").unionAll(first).select("row.*")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, for every document."""
    return mark_duplicates(read_table(spark, base_dir, "documents"))
