"""SentencePiece encoding that knows where every piece came from.

A text is normalised through the model's compiled character map, always taking
the longest prefix the map knows, and each normalised byte remembers the source
byte it stands for. The library encodes the normalised text, and each piece then
maps back to its span of source bytes.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from tidepool.llm.texts import batch_udf, small_slices, utf8
from tidepool.sources.tables import read_table

_SPACE = "▁".encode()  # stands for a space in pieces
MODEL_FILE = "piece_bpe_32k.model"


class CharacterMap:
    """The compiled character map: a double-array trie of source prefixes, then their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of ``text[at:]``."""
        if not self.units:
            return None
        found, node = None, _child(self.units[0])
        for place in range(at, len(text)):
            node ^= text[place]
            if node >= len(self.units) or self.units[node] & 0x800000FF != text[place]:
                break
            unit = self.units[node]
            node ^= _child(unit)
            if unit >> 8 & 1:
                begin = self.units[node] & 0x7FFFFFFF
                found = place + 1 - at, self.replacements[begin:self.replacements.index(b"\0", begin)]
        return found


def _child(unit: int) -> int:
    """A trie unit's offset to its children."""
    return unit >> 10 << ((unit & 1 << 9) >> 6)


class Normalised(NamedTuple):
    text: bytes
    source: np.ndarray | None  # source byte of each normalised byte, and of the end; None when only spaces changed


class Encoded(NamedTuple):
    ids: list[int]
    ends: np.ndarray  # source byte after each piece; it begins where the one before ends


class PieceEncoder:
    """Encodes and decodes exactly as the library does for one model."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.dummy_prefix, self.trim, self.escape = rules.add_dummy_prefix, rules.remove_extra_whitespaces, rules.escape_whitespaces
        self.suffix = proto.trainer_spec.treat_whitespace_as_suffix
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        # The same pieces without rules of their own, for text that is normalised already.
        rules.precompiled_charsmap, rules.name = b"", "identity"
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = False
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.sizes = np.array([1 if p.type == p.BYTE else 0 if p.type == p.UNKNOWN else len(p.piece.encode()) for p in proto.pieces], np.int64)

    def normalise(self, text: bytes) -> Normalised:
        """Text as the model sees it, aligned byte by byte with its source."""
        if not self.map.units and not self.trim and self.escape and not self.suffix:
            plain = text.replace(b" ", _SPACE)
            return Normalised(_SPACE + plain if self.dummy_prefix and text else plain, None)
        out, source, at = bytearray(), [], 0
        space = _SPACE if self.escape else b" "
        begin, end = 0, len(text)
        if self.trim:
            while begin < end and (step := self._step(text, begin))[1] == b" ":
                begin += step[0]
        at = begin
        prefix = self.dummy_prefix and at < end
        if prefix and not self.suffix:
            out += space
            source += [at] * len(space)
        after_space = self.trim
        while at < end:
            length, new = self._step(text, at)
            while after_space and new.startswith(b" "):
                new = new[1:]
            if new:
                plain = new.replace(b" ", space)
                out += plain
                source += [at] * len(plain)
                after_space = self.trim and new.endswith(b" ")
            at += length
        if self.trim:
            while out.endswith(space):
                del out[-len(space):], source[len(out):]
        if prefix and self.suffix:
            source += [end] * len(space)
            out += space
        return Normalised(bytes(out), np.array([*source, end], np.int64))

    def _step(self, text: bytes, at: int) -> tuple[int, bytes]:
        """Length and replacement of the next prefix; a character outside the map stays."""
        known = self.map.longest(text, at)
        if known:
            return known
        length = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
        return length, text[at:at + length]

    def encode(self, text: bytes) -> Encoded:
        """Ids of the whole text and the source byte after each piece."""
        normalised, source = self.normalise(text)
        plain = normalised.decode("utf-8", "replace")
        ids = self.plain.encode(plain, num_threads=1)
        sizes = self.sizes[np.array(ids, np.int32)]
        if sizes.min(initial=1) == 0:  # an unknown piece has no fixed size
            ends = np.array([p.end for p in self.plain.encode(plain, return_type="proto").pieces], np.int64)
        else:
            ends = np.cumsum(sizes)
        return Encoded(ids, self._ends_after_spaces(text, ends) if source is None else source[ends])

    def _ends_after_spaces(self, text: bytes, ends: np.ndarray) -> np.ndarray:
        """Source ends when only spaces grew from one byte to three and one may stand before the text."""
        prefix = len(_SPACE) if self.dummy_prefix and text else 0
        spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
        grown = spaces + 2 * np.arange(1, len(spaces) + 1) + prefix  # last normalised byte of each space
        return np.maximum(ends - prefix - 2 * np.searchsorted(grown, ends - 1, side="right"), 0)

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _model(spark: SparkSession, path: str):
    """The model's bytes, read once and shared with all tasks; a vocabulary file has a fixed size."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _list_array(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One list per array, without a Python object for each item."""
    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values), kind))


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Pieces of each whole text: doc_id, ids and ends.

    Piece ``i`` covers source bytes from ``ends[i - 1]`` (0 for the first) up to
    ``ends[i]``, so the spans tile the text. A null or empty text has no pieces.
    Repeated rows stay, an empty table gives no rows and other columns are
    ignored. A task holds the pieces of a few megabytes of text at a time.
    """
    model = _model(docs.sparkSession, model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            for part in small_slices(batch):
                ids, ends = [], []
                for text in part["text"]:
                    found = encoder.encode(text.as_py())
                    ids.append(np.array(found.ids, np.int32))
                    ends.append(found.ends)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], _list_array(ids, pa.int32()), _list_array(ends, pa.int64())], ["doc_id", "ids", "ends"])

    schema = StructType([docs.schema["doc_id"], StructField("ids", ArrayType(IntegerType())), StructField("ends", ArrayType(LongType()))])
    return docs.select("doc_id", utf8("text").alias("text")).mapInArrow(encode, schema)


def digest_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Digests of each whole text's encoding and of the text decoded from it.

    Returns doc_id, n_tokens, ids_sha256 (ids in decimal, joined by commas),
    decoded_sha256 and covered_bytes, the source bytes that the pieces' spans
    cover. A null text counts as empty.
    """
    model = _model(docs.sparkSession, model_path)
    names = ["n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"]

    def make():
        encoder = _encoder(model.value)
        decimal = [str(i) for i in range(encoder.library.vocab_size())]

        def digest(texts: list[bytes]) -> pa.Array:
            rows = []
            for text in texts:
                ids, ends = encoder.encode(text)
                joined = ",".join(map(decimal.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(joined.encode()).hexdigest(),
                             hashlib.sha256(encoder.decode(ids).encode()).hexdigest(), int(ends[-1]) if ids else 0))
            columns = list(zip(*rows)) or [()] * 4
            return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.string(), pa.string(), pa.int64()))], names)

        return digest

    found = batch_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long", make)(utf8("text"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def piece_digests(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encoding digests of every document with the model in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return digest_texts(read_table(spark, base_dir, "documents"), f"{tokenizer_dir}/{MODEL_FILE}")
