"""Changes between versions, erasure and clean-up of a table's files; all rows are made up for the tests."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tidepool.lake.table import LakeTable, PartitionField
from tidepool.lake.upkeep import erase_rows, remove_orphan_files, row_changes
from tidepool.plans import logs, trips

SCHEMA = "id long, kind string"


@pytest.fixture()
def table(spark, work_dir):
    rows = spark.createDataFrame([(i, "ab?/%"[i % 5]) for i in range(40)] + [(1, "b")], SCHEMA)
    made = LakeTable.create(spark, f"{work_dir}/t", rows.schema, [PartitionField("kind")])
    made.append(rows)
    return made


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def data_files(table):
    return set(glob.glob(f"{glob.escape(table.root)}/data/**/*.parquet", recursive=True))


def test_changes_leave_out_copied_rows_and_follow_each_version(spark, table):
    start = table.head()
    table.delete_where(F.col("id") <= 1)
    table.rewrite()
    table.append(spark.createDataFrame([(100, "a"), (100, "a")], SCHEMA))
    table.update({"kind": F.lit("z")}, where=F.col("id") == 7)
    table.delete_where(F.col("id") == 55)
    assert rows_of(row_changes(table, start)) == sorted(
        [(0, "a", "delete", 1), (1, "b", "delete", 1), (1, "b", "delete", 1), (100, "a", "insert", 2), (100, "a", "insert", 2),
         (7, "?", "delete", 3), (7, "z", "insert", 3)], key=repr)
    assert row_changes(table, table.head()).count() == 0


def test_erased_rows_are_in_no_version_and_no_file(spark, table):
    table.create_tag("old", table.head())
    table.create_branch("side")
    table.append(spark.createDataFrame([(3, "a"), (None, "a")], SCHEMA), branch="side")
    table.append(spark.createDataFrame([(3, "b")], SCHEMA), stage_id="staged")
    before = {ref: table.read(branch=ref).where("id IS NULL OR id <> 3") for ref in table.refs}
    before = {ref: rows_of(df) for ref, df in before.items()}
    erase_rows(table, F.col("id") == 3)
    for again in (table, LakeTable(spark, table.root)):
        assert {ref: rows_of(again.read(branch=ref)) for ref in again.refs} == before
        assert all(again.read(version=v).where("id = 3").count() == 0 for v in again.snapshots)
    assert spark.read.schema(SCHEMA).parquet(f"{table.root}/data/*/*").where("id = 3").count() == 0
    files = data_files(table)
    assert erase_rows(table, F.col("id") == 3)["deleted_files"] == 0 and data_files(table) == files


def test_orphans_are_deleted_and_all_versions_stay(spark, table):
    table.append(spark.createDataFrame([(5, "s")], SCHEMA), stage_id="staged")
    used = data_files(table)
    table.write_files(spark.createDataFrame([(i, "?%") for i in range(9)], SCHEMA))
    found = remove_orphan_files(table).collect()
    assert sum(r.record_count for r in found) == 9 and data_files(table) == used
    assert remove_orphan_files(table).count() == 0 and table.read(stage_id="staged").count() == 42


def test_a_dropped_table_leaves_nothing_to_read(spark, table):
    old = set(table.snapshots)
    table.drop()
    assert not LakeTable(spark, table.root).exists() and not data_files(table)
    assert LakeTable(spark, table.root).drop() == 0
    new = LakeTable.create(spark, table.root, spark.createDataFrame([], "x int").schema)
    assert new.read().columns == ["x"] and not old & set(new.snapshots)


def test_merges_do_not_depend_on_batches(spark, work_dir):
    rows = [(k, t, f"{k}{t}") for k in ("a", None, "b") for t in (3, 1, 2)]
    for cut in (1, 2, 9):
        made = LakeTable.create(spark, f"{work_dir}/{cut}", spark.createDataFrame([], "k string, t int, v string").schema)
        for i in range(0, 9, cut):
            batch = spark.createDataFrame(rows[i:i + cut], "k string, t int, v string")
            assert made.merge_latest(batch, ["k"], [F.col("t")], batch_key=str(i)) and made.merge_latest(batch, ["k"], [F.col("t")], batch_key=str(i)) is None
        assert rows_of(made.read()) == rows_of(spark.createDataFrame([("a", 3, "a3"), ("b", 3, "b3"), (None, 3, "None3")], "k string, t int, v string"))


def test_cleanup_changes_and_what_is_left_make_the_updated_version(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    changes = trips.trips_cleanup_changes(spark, base)
    assert {(r.change_type, r.change_ordinal) for r in changes.select("change_type", "change_ordinal").distinct().collect()} == {("delete", 1), ("delete", 2)}
    whole = changes.drop("change_type", "change_ordinal").unionByName(trips.taxi_fare_cleanup(spark, base))
    wanted = trips.read_trips_version(spark, base)
    assert whole.columns == wanted.columns and whole.exceptAll(wanted).count() == 0 and wanted.exceptAll(whole).count() == 0


def test_orphaned_log_files_hold_every_record(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    assert logs.remove_orphan_log_files(spark, base).agg(F.sum("record_count")).first()[0] == logs.logs_hourly_level_table(spark, base).count()


def test_merged_exports_keep_earlier_states(spark, work_dir):
    columns = "id long, state string"
    merged = LakeTable.create(spark, f"{work_dir}/dated", spark.createDataFrame([], f"{columns}, valid_from date, valid_to date").schema)
    exports = [[(1, "a"), (2, None), (3, "c"), (3, "c")], [(1, "b"), (2, None), (4, "d")], [(1, "a"), (4, "d")]]
    days = [dt.date(2024, 3, d) for d in (1, 2, 5)]
    for day, rows in zip(days, exports):
        assert merged.merge_export(spark.createDataFrame(rows, columns), day) is not None
        assert merged.merge_export(spark.createDataFrame(rows, columns), day) is None
    one, two, five = days
    assert rows_of(merged.read()) == sorted([(1, "a", one, two), (1, "a", five, None), (1, "b", two, five), (2, None, one, five),
                                             (3, "c", one, two), (4, "d", two, None)], key=repr)
    assert len(merged.snapshots) == 4


def test_clustered_files_hold_ranges_of_values(spark, work_dir):
    rows = spark.range(60000).select(F.when(F.col("id") % 3 > 0, F.xxhash64("id") % 500).alias("user"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    made = LakeTable.create(spark, f"{work_dir}/clustered", rows.schema)
    made.append(rows, writers=3)
    before, target = made.head(), 400_000
    made.cluster(["user", "text"], target)
    for version in (made.head(), before):
        assert made.read(version=version).exceptAll(rows).isEmpty() and made.read(version=version).count() == 60000
    sizes = [f["file_size"] for f in made.live_files(made.head())]
    assert max(sizes) <= 1.25 * target and len(sizes) <= 2 * -(-sum(sizes) // target) + 1
    spans = made.read_with_file().groupBy("_file").agg(F.min("user").alias("low"), F.max("user").alias("high"), F.count_if(F.col("user").isNull()).alias("nulls")).collect()
    users = sorted((s.low, s.high) for s in spans if s.low is not None)
    assert all(a[1] <= b[0] for a, b in zip(users, users[1:])) and sum(s.nulls > 0 and s.low is not None for s in spans) <= 1
