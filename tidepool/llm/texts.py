"""Shared helpers: texts as bytes in Arrow batches, word-run hashes, labelled training samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import new_work_dir

SLICE_BYTES = 4 << 20  # text handled at a time where results are larger than the text
WORD_BLOCK = 100_000  # words hashed at a time, so one very long text needs little memory

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE_CODES = np.random.default_rng(20240301).integers(1, 2**63, size=256, dtype=np.uint64) | np.uint64(1)


def stored(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """``df`` written once into the cluster's shared folder and read back, so lost executors cost no recomputation."""
    path = new_work_dir(df.sparkSession, label)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: Column | str) -> Column:
    """A text column as UTF-8 bytes, a null text as empty bytes."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("binary")


def batch_udf(return_type: str, make: Callable[[], Callable[[list], pa.Array]]):
    """An Arrow UDF over one bytes column.

    ``make`` runs once in each task and returns the function that turns a
    batch of values into the array of results.
    """

    @F.arrow_udf(return_type)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        handle = make()
        for batch in batches:
            yield handle(batch.to_pylist())

    return run


def small_slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``most`` bytes of text each; a longer text is a slice of its own."""
    begin = held = 0
    for i, size in enumerate(pc.binary_length(batch[column]).to_pylist()):
        if i > begin and held + size > most:
            yield batch.slice(begin, i - begin)
            begin, held = i, 0
        held += size
    if len(batch):
        yield batch.slice(begin)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the ids that no model learns from; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[list[bytes], np.ndarray, dict]:
    """A bounded sample of labelled texts outside the held-out fifth.

    About ``per_class`` rows of each label value are chosen by a hash of their
    id, so the same rows return on every run. Also returns each value's share
    of all labelled rows. Only the chosen ids are broadcast: they are bounded
    by ``per_class`` times the number of label values.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).select(
        "doc_id", F.col(label).alias("_label"))
    counts = {row["_label"]: row["count"] for row in usable.groupBy("_label").count().collect()}
    total = sum(counts.values())
    if not total:
        return [], np.empty(0), {}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = usable.where(F.greatest(*(F.when(F.col("_label") == value, F.lit(1_000_000.0 * per_class / n)).otherwise(0.0)
                                       for value, n in counts.items()), F.lit(0.0)) > draw)
    rows = (docs.select("doc_id", utf8("text").alias("_text")).join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "_text", "_label").toArrow().sort_by([("doc_id", "ascending")]))
    return (rows["_text"].to_pylist(), np.array(rows["_label"].to_pylist()),
            {value: n / total for value, n in counts.items()})


def class_weights(labels: np.ndarray, shares: dict) -> np.ndarray:
    """Row weights that give each class of a sample its share of all labelled rows."""
    weights = np.ones(len(labels))
    for value, share in shares.items():
        own = labels == value
        if own.any():
            weights[own] = share / own.mean()
    return weights / weights.mean() if len(weights) else weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer block comes."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, length: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < length:
            size = 1 << length.bit_length()
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(cls, name, np.cumprod(powers))
        return cls.up, cls.down


def run_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive words, in text order.

    Each byte adds its random code times a power of an odd base, so any run's
    hash is a difference of two prefix sums, whatever the run's length. Fewer
    words than ``size`` give no hash.
    """
    parts = []
    for begin in range(0, len(words) - size + 1, WORD_BLOCK):
        block = b" ".join(words[begin:begin + WORD_BLOCK + size - 1])
        data = np.frombuffer(block, np.uint8)
        up, down = _Powers.of(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=sums[1:])
        gaps = np.flatnonzero(data == 32)
        starts = np.concatenate(([0], gaps + 1))
        ends = np.concatenate((gaps, [len(data)]))
        starts, ends = starts[:len(starts) - size + 1], ends[size - 1:]
        parts.append(mix((sums[ends] - sums[starts]) * down[starts]))
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)
