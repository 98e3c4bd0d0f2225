import os

import pytest
from pyspark.sql import functions as F

from tests.strict_click_json import decode
from tidepool.functions.clicks import decode_clicks, encode_clicks, rejected_messages, with_decoded
from tidepool.schemas import CLICK_FIELDS
from tidepool.sources.messages import read_messages

# Made-up messages for the test, one per rule of the strict click schema.
CASES = [
    (b'{"timestamp": "2024-03-01 00:00:01", "event": "view_item", "user_id": "user_1", "site_id": "a.example", "url": "/item/1", "on_site_seconds": 5, "viewed_percent": 50}', "click"),
    (b'{"event": "view_item"}', "click"),
    (b'{"event": null, "url": "/x"}', "click"),
    (b'{"event": "a", "event": "b"}', "click"),
    (b'{"event": "a"} trailing text', "click"),
    (b'{"on_site_seconds": "55"}', "click"),
    (b'{"on_site_seconds": 5.9, "viewed_percent": -7.9}', "click"),
    (b'{"user_id": 65}', "click"),
    (b'{"url": "/caf\\u00e9 \xc3\xa9"}', "click"),
    (b'{"event": " View_Item"}', "click"),
    (b"null", "skip"),
    (None, "reject"),
    (b"", "reject"),
    (b"   ", "reject"),
    (b'{"timestamp": "2024-03-01', "reject"),
    (b'[{"event": "a"}]', "reject"),
    (b"{'event': 'a'}", "reject"),
    (b'{"Event": "a"}', "reject"),
    (b'{"extra": 1}', "reject"),
    (b'{"site_id": {"host": "a"}}', "reject"),
    (b'{"url": ["a"]}', "reject"),
    (b'{"viewed_percent": true}', "reject"),
    (b'{"event": false}', "reject"),
    (b'{"viewed_percent": 99999999999}', "reject"),
    (b'{"viewed_percent": "5.5"}', "reject"),
    (b'{"viewed_percent": "abc"}', "reject"),
    (b"42", "reject"),
    (b'"text"', "reject"),
    (b"\xff\xfe{}", "reject"),
]


def _status(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_offset bigint, value binary")
    return {r.msg_offset: r for r in with_decoded(df).collect()}


def test_rules_one_by_one(spark):
    got = _status(spark, [v for v, _ in CASES])
    for i, (value, expected) in enumerate(CASES):
        assert got[i]._status == expected, (value, got[i])
        assert decode(value)[0] == expected, value
        if expected == "reject":
            assert got[i]._reason


def test_values(spark):
    got = _status(spark, [v for v, _ in CASES])
    assert got[3].event == "b"
    assert got[5].on_site_seconds == 55
    assert (got[6].on_site_seconds, got[6].viewed_percent) == (5, -7)
    assert got[7].user_id == "65"
    assert got[8].url == "/café é"
    assert got[9].event == " View_Item"


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_matches_python_rules_on_topic(spark, data_dir, sf):
    path = os.path.join(data_dir, sf, "click_messages.parquet")
    msgs = read_messages(spark, path)
    pdf = msgs.select("msg_offset", "value").toPandas()
    expected = {}
    for off, val in zip(pdf.msg_offset, pdf.value):
        status, row = decode(None if val is None else bytes(val))
        expected[int(off)] = (status, row)
    got = {r.msg_offset: r for r in with_decoded(msgs).collect()}
    assert len(got) == len(expected)
    for off, (status, row) in expected.items():
        r = got[off]
        assert r._status == status, (off, bytes(r.value) if r.value is not None else None, r._reason)
        if status == "click":
            assert tuple(r[c] for c in CLICK_FIELDS) == row, off


def test_rejects_plus_clicks_cover_topic(spark, data_dir):
    msgs = read_messages(spark, os.path.join(data_dir, "sf0.01", "click_messages.parquet"))
    clicks = decode_clicks(msgs)
    rejects = rejected_messages(msgs)
    nulls = msgs.where(F.trim(F.col("value").cast("string")) == "null").count()
    assert clicks.count() + rejects.count() + nulls == msgs.count()
    assert clicks.join(rejects, "msg_offset").count() == 0


def test_encode_then_decode_is_identity(spark, data_dir):
    msgs = read_messages(spark, os.path.join(data_dir, "sf0.01", "click_messages.parquet"))
    clicks = decode_clicks(msgs)
    again = decode_clicks(encode_clicks(clicks))
    assert again.count() == clicks.count()
    assert again.exceptAll(clicks).count() == 0 and clicks.exceptAll(again).count() == 0


def test_number_text_comes_from_the_first_object_and_the_last_member(spark):
    # Made-up messages for the test.
    values = [b'{"url": 3} {"url": 4}', b'{"\\u0075rl": 5.90}', b'{"event": "\\"url\\": 7", "url": 1, "url": 1e2}', b'{"url": NaN}',
              b'{"event": "' + b"x" * 1_000_000 + b'", "url": 6}']
    got = _status(spark, values)
    assert [got[i].url for i in (0, 1, 2, 4)] == ["3", "5.90", "1e2", "6"]
    assert [got[i]._status for i in range(5)] == ["click", "click", "click", "reject", "click"]


def test_a_later_value_replaces_a_nested_one(spark):
    # Made-up messages for the test: nested values that a later member of the same name replaces.
    values = [b'{"url": [1, 2], "url": 5.90}', b'{"event": [1,2], "event": "x", "url": 7}', b'{"url": {"url": 1, "b": [{}, "]"]}, "site_id": 2, "url": 1e2}',
              b' {"event": "[{", "url": [[["\\"}"]]], "url": 3}', b'{"timestamp": null, "timestamp": [-2588, -453], "timestamp": 0.5, "url": [1]}']
    got = _status(spark, values)
    assert [(got[i].event, got[i].site_id, got[i].url) for i in range(4)] == [
        (None, None, "5.90"), ("x", None, "7"), (None, "2", "1e2"), ("[{", None, "3")]
    assert [got[i]._status for i in range(5)] == ["click"] * 4 + ["reject"]
    assert all(decode(v) == ("click", tuple(got[i][c] for c in CLICK_FIELDS)) for i, v in enumerate(values[:4]))
