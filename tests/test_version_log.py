"""Reports on every version of a log against a replay of each chain; the log is made up for the tests."""

import datetime as dt
import random

from tidepool.lake import history

DAY = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
SNAPSHOTS = "snapshot_id long, table_name string, parent_id long, committed_at timestamp, operation string"
FILES = "snapshot_id long, file_path string, status string, partition_key string, record_count long, file_size_in_bytes long"
REFS = "table_name string, ref_name string, moved_at timestamp, snapshot_id long, action string"


def make_log(seed, versions):
    """Branching chains whose versions add, delete and add again a few shared paths."""
    draw = random.Random(seed)
    snapshots, files = [], []
    for v in range(versions):
        parent = None if v < 2 else draw.choice([v - 2, v - 2, v - 2, draw.randrange(v) // 2 * 2 + v % 2, 10_000])
        parent = parent if parent is None or parent < v or parent == 10_000 else v - 2
        snapshots.append((v, "ab"[v % 2], parent, DAY + dt.timedelta(hours=v), "append"))
        for path in draw.sample(range(8), 3):
            for status in draw.choice((["added"], ["deleted"], ["deleted", "added"])):
                files.append((v, f"{'ab'[v % 2]}/{path}", status, None, 10 ** path, 3))
    return snapshots, files


def replay(snapshots, files):
    live = {}
    for v, _, parent, *_ in snapshots:
        own = set(live.get(parent, ()))
        own -= {f[1] for f in files if f[0] == v and f[2] == "deleted"}
        live[v] = own | {f[1] for f in files if f[0] == v and f[2] == "added"}
    return live


def test_totals_and_expiry_equal_a_replay(spark):
    snapshots, files = make_log(5, 90)
    live = replay(snapshots, files)
    s, f = spark.createDataFrame(snapshots, SNAPSHOTS), spark.createDataFrame(files, FILES)
    totals = {r.snapshot_id: (r.live_files, r.live_records, r.live_bytes) for r in history.version_live_totals(s, f).collect()}
    assert totals == {v: (len(own), sum(10 ** int(p[2:]) for p in own), 3 * len(own)) for v, own in live.items()}

    refs = spark.createDataFrame([("a", "main", DAY, 40, "commit"), ("b", "old", DAY, 11, "tag")], REFS)
    parents = {v: parent for v, _, parent, *_ in snapshots}
    kept, at = {11} | set(range(84, 90)), 40
    for _ in range(3):
        kept, at = kept | ({at} if at in live else set()), parents.get(at)
    expected = {p for v, own in live.items() if v not in kept for p in own} - {p for v in kept for p in live[v]}
    unused = history.expire_versions(s, refs, f, DAY + dt.timedelta(hours=84), retain_last=3)
    assert {r.file_path for r in unused.collect()} == expected


def test_refresh_plan_leaves_out_rewrites_and_lists_undone_versions(spark):
    operations = ["append", "append", "replace", "append"]
    snapshots = [(v, "t", v - 1 if v else None, DAY, operation) for v, operation in enumerate(operations)]
    files = [(v, f"f{v}", "added", f"p{v}", 1, 1) for v in range(4)]
    s, f = spark.createDataFrame(snapshots, SNAPSHOTS), spark.createDataFrame(files, FILES)

    def plan(tagged, head):
        refs = [("t", "main", DAY, head, "commit"), ("t", "first", DAY, 0, "tag"), ("t", "second", DAY, tagged, "tag")]
        return sorted(map(tuple, history.downstream_refresh_plan(s, spark.createDataFrame(refs, REFS), f).collect()))

    assert plan(1, 2) == plan(1, 1) == plan(1, None) == []
    assert plan(1, 3) == plan(3, 1) == [("t", "p3", "second", 1)]
    assert plan(3, 0) == [("t", "p1", "second", 1), ("t", "p3", "second", 1)]
