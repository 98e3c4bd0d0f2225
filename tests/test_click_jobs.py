"""Click jobs against a plain-Python brute force over the decoded topic."""

import collections
import datetime as dt
import os
import re
import time

import pyarrow.parquet as pq
import pytest

from tests.strict_click_json import FIELDS, decode
from tidepool.plans import clicks as C

os.environ["TZ"] = "UTC"
time.tzset()
UTC = dt.timezone.utc
SHAPE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\Z")
DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def topic(request, data_dir):
    base = os.path.join(data_dir, request.param)
    table = pq.read_table(os.path.join(base, "click_messages.parquet")).to_pylist()
    decoded = []
    for m in table:
        status, row = decode(m["value"])
        decoded.append((m, status, dict(zip(FIELDS, row)) if row else None))
    return base, decoded


def clicks_of(topic):
    return [(m, row) for m, status, row in topic[1] if status == "click"]


def click_time(text):
    if text is None or not SHAPE.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def as_counter(rows):
    return collections.Counter(tuple(r) for r in rows)


def test_clicks_per_event(spark, topic):
    want = collections.Counter(row["event"] for _, row in clicks_of(topic))
    got = {r.event: r.clicks for r in C.clicks_per_event(spark, topic[0]).collect()}
    assert got == dict(want)


def test_distinct_events(spark, topic):
    want = {row["event"] for _, row in clicks_of(topic)}
    got = [r.event for r in C.distinct_click_events(spark, topic[0]).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_hourly_counts(spark, topic):
    want = collections.Counter()
    for _, row in clicks_of(topic):
        t = click_time(row["timestamp"])
        want[(t.replace(minute=0, second=0) if t else None, row["event"])] += 1
    got = {(r.click_hour, r.event): r.clicks for r in C.clicks_hourly_event_counts(spark, topic[0]).collect()}
    assert got == dict(want)


def test_site_url_views(spark, topic):
    acc = collections.defaultdict(lambda: [0, 0, 0])
    for _, row in clicks_of(topic):
        if row["event"] == "view_item":
            a = acc[(row["site_id"], row["url"])]
            a[0] += 1
            if row["viewed_percent"] is not None:
                a[1] += row["viewed_percent"]
                a[2] += 1
    got = {(r.site_id, r.url): (r.views, r.avg_viewed_percent) for r in C.site_url_views(spark, topic[0]).collect()}
    assert set(got) == set(acc)
    for k, (n, s, c) in acc.items():
        assert got[k][0] == n
        assert (got[k][1] is None) if c == 0 else abs(got[k][1] - s / c) < 1e-9


def test_user_click_counts(spark, topic):
    acc = {}
    for _, row in clicks_of(topic):
        a = acc.setdefault(row["user_id"], [0, 0, None, None])
        a[0] += 1
        a[1] += row["event"] == "purchase"
        ts = row["timestamp"]
        if ts is not None:
            a[2] = ts if a[2] is None else min(a[2], ts)
            a[3] = ts if a[3] is None else max(a[3], ts)
    got = {r.user_id: [r.clicks, r.purchases, r.first_ts, r.last_ts]
           for r in C.user_click_counts(spark, topic[0]).collect()}
    assert got == acc


def test_late_clicks(spark, topic):
    acc = {}
    for m, row in clicks_of(topic):
        t = click_time(row["timestamp"])
        day = t.date() if t else None
        a = acc.setdefault(day, [0, 0, None])
        a[0] += 1
        if t is not None:
            delay_us = int((m["msg_ts"].astimezone(UTC).replace(tzinfo=None) - t) / dt.timedelta(microseconds=1))
            a[1] += delay_us > 3600 * 10 ** 6
            d = delay_us // 10 ** 6
            a[2] = d if a[2] is None else max(a[2], d)
    got = {r.click_day: [r.clicks, r.late_clicks, r.max_delay_seconds]
           for r in C.late_clicks_report(spark, topic[0]).collect()}
    assert got == acc


def test_site_day(spark, topic):
    acc = {}
    for _, row in clicks_of(topic):
        t = click_time(row["timestamp"])
        a = acc.setdefault((row["site_id"], t.date() if t else None), [0, 0, 0, set()])
        a[0] += 1
        a[1] += row["event"] == "view_item"
        a[2] += row["event"] == "purchase"
        if row["user_id"] is not None:
            a[3].add(row["user_id"])
    want = {k: [a, b, c, len(d)] for k, (a, b, c, d) in acc.items()}
    got = {(r.site_id, r.click_day): [r.clicks, r.views, r.purchases, r.users]
           for r in C.clicks_per_site_day(spark, topic[0]).collect()}
    assert got == want


def test_column_profile(spark, topic):
    rows = [row for _, row in clicks_of(topic)]
    got = {r.column_name: (r.position, r.data_type, r.non_null_count, r.row_count)
           for r in C.click_column_profile(spark, topic[0]).collect()}
    for i, f in enumerate(FIELDS):
        kind = "int" if f in ("on_site_seconds", "viewed_percent") else "string"
        assert got[f] == (i + 1, kind, sum(r[f] is not None for r in rows), len(rows))


def test_dedupe(spark, topic):
    best = {}
    for m, row in clicks_of(topic):
        key = (row["event"], row["user_id"], row["timestamp"])
        if key not in best or m["msg_offset"] < best[key][0]:
            best[key] = (m["msg_offset"],) + tuple(row[f] for f in FIELDS)
    got = [tuple(r) for r in C.dedupe_clicks(spark, topic[0]).collect()]
    assert sorted(got, key=repr) == sorted(best.values(), key=repr)


def test_rejects(spark, topic):
    want = {m["msg_offset"] for m, status, _ in topic[1] if status == "reject"}
    got = C.click_message_rejects(spark, topic[0]).collect()
    assert {r.msg_offset for r in got} == want
    assert all(r.reason for r in got)
