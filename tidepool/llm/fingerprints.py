"""Fingerprints of texts whose share of equal samples estimates generalised Jaccard similarity.

A text is a bag of words, each weighted by how often it occurs. For every sample
a word draws two gamma values and a uniform one from its own hash: the width of a
ladder's rungs, the value to beat, and the ladder's offset. They place the word's
weight on a rung, and the word with the least resulting value is the sample,
together with its rung. Two texts pick the same word and rung with a probability
equal to the sum of their smaller weights over the sum of their larger ones.

Both gamma values are built from exponential ones so that a word of weight 1
has a value that is exponential itself. Most words occur once, and for them
alone the least value is found by comparing hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidepool.llm.texts import batch_udf, mix, run_hashes, utf8

SAMPLES = 128  # the estimate is off by 0.04 at most on average
BLOCK = 1024  # distinct words of one text compared at a time
_STREAMS = np.random.default_rng(20240311).integers(1, 2**63, SAMPLES, dtype=np.uint64) | np.uint64(1)
_INVERSES = np.array([pow(int(s), -1, 2**64) for s in _STREAMS], np.uint64)


def _exponential(bits: np.ndarray) -> np.ndarray:
    """Exponential values from random 64-bit numbers, larger numbers giving smaller values."""
    return -np.log(((bits >> np.uint64(11)) + 0.5) * 2.0**-53)


def _coarse_exponentials(bits: np.ndarray) -> Iterator[np.ndarray]:
    """Two exponential values from the halves of random 64-bit numbers, in 32-bit precision."""
    for half in (bits >> np.uint64(32), bits & np.uint64(0xFFFFFFFF)):
        yield -np.log((half.astype(np.float32) + np.float32(0.5)) * np.float32(2**-32))


def _values(bits: np.ndarray, log_weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Value and rung of words that occur more than once."""
    once = _exponential(bits)  # the value at weight 1, on rung 0
    more, below = _coarse_exponentials(mix(bits))
    draw = once + more  # gamma with shape 2, as is the width
    width = below + np.log((draw / once).astype(np.float32))
    rung = np.floor((log_weight + below) / width)
    return np.where(rung == 0, once, draw * np.exp(below - width * (rung + 1))), rung


def samples(text: bytes) -> np.ndarray:
    """SAMPLES numbers from 1 to 65535, or zeros for a text without words."""
    names, counts = np.unique(run_hashes(text.split(), 1), return_counts=True)
    least, found, each = np.full(SAMPLES, math.inf), np.zeros(SAMPLES, np.uint64), np.arange(SAMPLES)

    def keep(value: np.ndarray, bits: np.ndarray, rung: np.ndarray | np.uint64) -> None:
        word = bits * _INVERSES  # multiplying by an odd number can be undone
        picked = mix(word + rung * _STREAMS[0]) % np.uint64(65535) + np.uint64(1)
        found[:] = np.where(value < least, picked, found)
        least[:] = np.minimum(value, least)

    once, more = names[counts == 1, None], names[counts > 1, None]
    weight = np.log(counts[counts > 1, None].astype(np.float32))
    for begin in range(0, len(once), BLOCK):
        bits = (once[begin:begin + BLOCK] * _STREAMS).max(axis=0)
        keep(_exponential(bits), bits, np.uint64(0))
    for begin in range(0, len(more), BLOCK):
        bits = more[begin:begin + BLOCK] * _STREAMS
        value, rung = _values(bits, weight[begin:begin + BLOCK])
        best = value.argmin(axis=0)
        keep(value[best, each], bits[best, each], rung[best, each].astype(np.uint64))
    return found.astype("<u2")


def fingerprint(texts: Column | str) -> Column:
    """The fingerprint of each whole text, two bytes a sample.

    Words are runs of other characters than ASCII white space. Equal texts have
    equal fingerprints, repeated rows too. Null, empty and blank texts share
    one fingerprint, that of no words.
    """


    def prints(texts: list[bytes]) -> pa.Array:
        return pa.array([samples(t).tobytes() for t in texts], pa.binary())

    return batch_udf("binary", lambda: prints)(utf8(texts))


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of equal samples of two fingerprints, from 0 to 1; null if either is null. Two texts without words are alike."""
    empty = bytes(2 * SAMPLES)
    left, right = (np.frombuffer(b"".join(x or empty for x in c.to_pylist()), "<u2").reshape(-1, SAMPLES) for c in (a, b))
    known = a.is_valid().to_numpy(zero_copy_only=False) & b.is_valid().to_numpy(zero_copy_only=False)
    return pa.array((left == right).mean(axis=1), pa.float64(), mask=~known)
