"""License notices in texts, found even when a few letters are wrong.

A notice may differ from its phrase by a number of edits k. Cut into k + 1
seeds, the phrase has at least one seed left untouched, so an exact search for
the seeds finds every place worth a look; a bounded-error match then settles
each place and reports its span. Words that tell one license from another, and
all numbers, must stand in the match without an edit.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.texts import batch_udf, utf8
from tidepool.sources.tables import read_table

# Phrases counted exactly: label and words.
EXACT_PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
# Notices searched with errors: label, words, the edits allowed, and the words that allow none.
FUZZY_NOTICES = [
    ("mit", "under the mit license", 2, "mit"),
    ("apache-2", "apache license version 2", 2, "apache"),
    ("cc-by-nc", "licensed under cc by nc", 2, "cc by nc"),
    ("gpl-3", "gnu general public license version 3", 3, "gnu"),
    ("gpl-2", "gnu general public license version 2", 3, "gnu"),
    ("lgpl", "gnu lesser general public license", 3, "gnu lesser"),
    ("mpl-2", "mozilla public license version 2", 3, "mozilla"),
    ("bsd", "redistribution and use in source and binary forms", 4, ""),
    ("cc-by-sa", "creative commons attribution sharealike", 3, ""),
    ("cc0", "creative commons zero public domain", 3, "zero"),
]
# Words are runs of digits, letters a-z and non-ASCII bytes; all else separates them.
_SEPARATE = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


class Notice(NamedTuple):
    label: str
    first_word: int
    last_word: int  # included
    errors: int
    similarity: float


class _Pattern:
    def __init__(self, label: str, words: str, errors: int, exact: str):
        phrase = f" {words} ".encode()
        self.label, self.length, self.errors = label, len(words), errors
        self.exact, self.numbers = set(exact.encode().split()), [w for w in words.encode().split() if w.isdigit()]
        step = -(-len(phrase) // (errors + 1))
        self.seeds = [(phrase[at:at + step], at) for at in range(0, len(phrase), step)]
        # Spaces at both ends hold a match to whole words; edits fall inside.
        self.match = regex.compile(b"(?b)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(words.encode(), literal_spaces=True), errors))

    def find(self, text: bytes) -> dict[tuple[int, int], int]:
        """Byte spans of matches in normalised text, with their edits."""
        found: dict[tuple[int, int], int] = {}
        settled = -1
        places = sorted({p for seed, at in self.seeds for p in _places(text, seed, at)})
        for place in places:
            if place <= settled:
                continue
            begin = max(0, place - self.errors - 1)
            hit = self.match.search(text, begin, min(len(text), place + self.length + 2 * self.errors + 3))
            if hit:
                settled = hit.start()
                if self._decided_by(hit.group().split()):
                    found[hit.span()] = sum(hit.fuzzy_counts)
        return found

    def _decided_by(self, words: list[bytes]) -> bool:
        return self.exact.issubset(words) and [w for w in words if w.isdigit()] == self.numbers


def _places(text: bytes, part: bytes, offset: int = 0):
    at = text.find(part)
    while at >= 0:
        yield max(0, at - offset)
        at = text.find(part, at + 1)


def words_of(text: bytes) -> list[bytes]:
    """The text's words, with A-Z in lower case."""
    return text.lower().translate(_SEPARATE).split()


def find_notices(text: bytes, patterns: list[_Pattern]) -> list[Notice]:
    """Every notice in text normalised to words with one space around each.

    Of overlapping notices the one with the fewest errors, then the longest, stands.
    """
    hits = sorted(((errors, begin - end, begin, end, pattern) for pattern in patterns for (begin, end), errors in pattern.find(text).items()),
                  key=lambda hit: hit[:4])
    found, taken = [], []
    for errors, _, begin, end, pattern in hits:
        if all(end <= b or e <= begin for b, e in taken):
            taken.append((begin, end))
            found.append(Notice(pattern.label, text.count(b" ", 0, begin) - 1, text.count(b" ", 0, end) - 1,
                                errors, 1.0 - errors / pattern.length))
    return sorted(found)


_TYPE = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
         "notices array<struct<label string, first_word long, last_word long, errors int, similarity double>>")


def _scan():
    patterns = [_Pattern(*notice) for notice in FUZZY_NOTICES]
    phrases = [(label, f" {words} ".encode()) for label, words in EXACT_PHRASES]
    kind = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                      ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
                      ("notices", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                                                      ("errors", pa.int32()), ("similarity", pa.float64())])))])

    def scan(texts: list[bytes]) -> pa.Array:
        rows = []
        for text in texts:
            words = words_of(text)
            plain = b" %s " % b" ".join(words)
            base = [(plain.count(b" ", 0, at + 1) - 1, label) for label, phrase in phrases for at in _places(plain, phrase)]
            notices = find_notices(plain, patterns)
            base_labels = {label for _, label in base}
            rows.append({
                "n_words": len(words), "n_base": len(base),
                "first_word": min(base)[0] if base else None, "last_word": max(base)[0] if base else None,
                "base_labels": ",".join(sorted(base_labels)),
                "labels": ",".join(sorted(base_labels | {n.label for n in notices})),
                "score": 1.0 if base else max((n.similarity for n in notices), default=0.0),
                "notices": [n._asdict() for n in notices],
            })
        return pa.array(rows, kind)

    return scan


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License phrases and notices of each whole text.

    Exact phrases give ``n_base``, ``first_word``, ``last_word`` and
    ``base_labels``; ``labels`` adds those of notices found with errors, which
    ``notices`` lists with their word spans and edits. ``score`` is the best
    match's similarity, 1 for an exact phrase and 0 without any. A null text
    counts as empty: no words, no labels, null positions. Repeated rows each
    have their row, an empty table gives none, and other columns are ignored.
    """
    found = batch_udf(_TYPE, _scan)(utf8("text"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices of every document."""
    return scan_licenses(read_table(spark, base_dir, "documents"))
