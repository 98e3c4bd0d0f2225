"""The filter audit against documents put through every order one by one; all texts are made up for the tests."""

import re
from collections import Counter
from itertools import permutations

import pytest

from tidepool.llm.filter_audit import COUNTS, audit_orders, failure_cells

ROWS = [(1, "a b c d " * 60, "en"), (2, "a b c d " * 60, "de"), (3, "A" * 9, "en"), (4, None, None), (5, "", "en"), (6, " ".join(map(str, range(250))), "en"),
        (7, " ".join(map(str, range(250))), "en"), (8, "50 % | off", "de"), (9, "x\x0by x y", "de"), (10, " ".join(f"W{i}" for i in range(300)), "fr"),
        (11, "one #tag " * 120, "fr"), (12, "a b c d " * 60, "en"), (13, "", None)]
LABELS = [(1, 1, 0), (2, 1, 1), (3, None, 1), (7, 1, 0), (12, 0, 1), (99, 1, 1)]


def failures(row, rows):
    text = row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
             "D": bool(re.search(r"[#$%&*|]", text)), "E": any((r[1] or "") == text and r[0] < row[0] for r in rows)}
    return {letter for letter, failed in fails.items() if failed}


def plain_audit(rows, labels):
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    counts, shapley = {}, Counter()
    for row in rows:
        fails, part, (good, toxic) = failures(row, rows), row[2] or "", marks.get(row[0], (False, False))
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order, 1):
                cell = counts.setdefault((part, order, step), Counter())
                gone, failed = bool(fails & set(order[:step - 1])), letter in fails
                cell.update(kept=not gone and not failed, removed=failed and not gone, redundant=failed and gone, unique_fails=fails == {letter},
                            good_lost=failed and not gone and good, toxic_lost=failed and not gone and toxic)
                shapley[part, letter] += failed and not gone
    return {(*key, *(cell[c] for c in COUNTS), shapley[key[0], key[1][key[2] - 1]]) for key, cell in counts.items()}


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], []])
def test_counts_equal_those_of_single_documents(spark, rows):
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, lang string, mask string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = audit_orders(failure_cells(docs, labels)).collect()
    assert {tuple(r) for r in found} == plain_audit(rows, LABELS) and len(found) == 600 * len({r[2] or "" for r in rows})


def test_repeated_rows_have_one_first(spark):
    docs = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (None, "a", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {(r.mask, r.n) for r in failure_cells(docs, labels).collect()} == {("A", 1), ("AE", 2)}
