"""What the partition value of a file says about a bound on its rows."""

import pytest
from pyspark.sql import types as T

from tidepool.lake.table import _may_match, _must_match


@pytest.mark.parametrize("op, value, may, must", [
    ("=", 2.5, False, False), ("<", 2.5, True, True), (">", 2.5, False, False), ("=", 2, True, True), ("=", "2", True, False)])
def test_whole_number_partitions_against_any_bound(op, value, may, must):
    assert _may_match("identity", T.LongType(), "2", op, value) is may
    assert _must_match("identity", T.LongType(), "2", op, value) is must


def test_partitions_filed_as_null():
    assert _may_match("identity", T.StringType(), None, "=", "")
    assert _may_match("hour", T.StringType(), None, ">", "2024-03-01")
    assert not _may_match("identity", T.LongType(), None, "=", 1)
    assert not _must_match("identity", T.StringType(), None, "=", "")


@pytest.mark.parametrize("op, holds", [("=", False), (">", True), (">=", True), ("<", False), ("<=", False)])
def test_float_partitions_compare_as_the_value_they_hold(op, holds):
    # A 32-bit 0.1 is a little more than the 64-bit 0.1 of the bound.
    assert _may_match("identity", T.FloatType(), "0.1", op, 0.1) is holds
    assert _must_match("identity", T.FloatType(), "0.1", op, 0.1) is holds
    assert _may_match("identity", T.FloatType(), "0.5", op, 0.5) is ("=" in op)
