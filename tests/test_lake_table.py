"""Versioned table semantics on small made-up tables."""

import datetime as dt
import os

import pytest
from pyspark import AccumulatorParam, TaskContext
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.lake import LakeTable, PartitionField
from tidepool.lake.files import append_files, write_data_files
from tidepool.lake.table import TARGET_FILE_SIZE, path_exists

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("borough", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("amount", T.DoubleType()),
])
UTC = dt.timezone.utc


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def sample(spark):
    # Made-up rows with a NULL borough, a repeated row and a NULL time.
    t = dt.datetime(2024, 3, 1, 10, tzinfo=UTC)
    return rows(spark, [
        (1, "Queens", t, 1.0), (2, "Manhattan", t + dt.timedelta(days=1), 2.0), (3, None, t, 3.0),
        (3, None, t, 3.0), (4, "Bronx", None, None), (5, "Brooklyn", t + dt.timedelta(days=9), 5.0),
    ])


def multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_create_is_idempotent_and_reopens(spark, work_dir):
    t = LakeTable.create(spark, f"{work_dir}/t", SCHEMA)
    t.append(sample(spark))
    again = LakeTable.create(spark, f"{work_dir}/t", SCHEMA)
    assert again.head() == t.head()
    assert multiset(again.read()) == multiset(sample(spark))


def test_delete_keeps_unknown_and_rewrites_only_touched_files(spark, work_dir):
    t = LakeTable.create(spark, f"{work_dir}/t", SCHEMA, [PartitionField("ts", "day")])
    t.append(sample(spark))
    before = {f["path"] for f in t.live_files(t.head())}
    t.delete_where(F.col("amount") > 1.5)
    snap = t.snapshots[t.head()]
    assert set(snap["removed"]) <= before
    kept = multiset(t.read())
    assert [r[0] for r in kept] == [1, 4]  # NULL amount keeps the row
    untouched = {f["path"] for f in t.live_files(t.head())} & before
    assert untouched, "files without matching rows must stay as they are"


def test_whole_partition_delete_rewrites_nothing(spark, work_dir):
    t = LakeTable.create(spark, f"{work_dir}/t", SCHEMA, [PartitionField("ts", "day")])
    t.append(sample(spark))
    t.delete_where(F.col("ts") < F.lit(dt.datetime(2024, 3, 2, tzinfo=UTC)))
    snap = t.snapshots[t.head()]
    assert snap["action"] == "delete" and snap["added"] == []
    assert sorted(r.id for r in t.read().collect()) == [2, 4, 5]


def test_scan_prunes_partitions_but_filters_exactly(spark, work_dir):
    t = LakeTable.create(spark, f"{work_dir}/t", SCHEMA, [PartitionField("ts", "day")])
    t.append(sample(spark))
    bound = [("ts", ">=", dt.datetime(2024, 3, 2, 5, tzinfo=UTC))]
    files = t.prune(t.live_files(t.head()), bound)
    assert {f["partition"][t.partition_key("ts", "day")] for f in files} == {"2024-03-02", "2024-03-10"}
    assert sorted(r.id for r in t.scan(bound).collect()) == [2, 5]


def test_identity_partition_added_later(spark, work_dir):
    t = LakeTable.create(spark, f"{work_dir}/t", SCHEMA)
    t.append(sample(spark).where("id < 3"))
    t.set_partitioning([PartitionField("borough")])
    t.append(sample(spark).where("id >= 3"))
    assert sorted(r.id for r in t.scan([("borough", "=", "Bronx")]).collect()) == [4]
    assert t.read().count() == 6


def test_schema_evolution_maps_by_column_id(spark, work_dir):
    t = LakeTable.create(spark, f"{work_dir}/t", SCHEMA)
    t.append(sample(spark))
    t.rename_column("amount", "fare")
    t.add_column("amount", T.DoubleType())
    t.widen_column("fare", T.DoubleType())
    t.move_column("fare", after="id")
    assert t.read().columns == ["id", "fare", "borough", "ts", "amount"]
    assert t.read().where("amount is not null").count() == 0
    with pytest.raises(ValueError):
        t.widen_column("borough", T.IntegerType())


def test_branch_publish_and_drop(spark, work_dir):
    t = LakeTable.create(spark, f"{work_dir}/t", SCHEMA)
    t.append(sample(spark))
    t.create_branch("b")
    t.delete_where(F.col("borough") == "Manhattan", branch="b")
    assert t.read().count() == 6 and t.read(branch="b").count() == 5
    t.publish(version=t.head("b"))
    assert t.read().count() == 5
    t.create_branch("c")
    t.delete_where(F.col("borough").like("%"), branch="c")
    t.drop_branch("c")
    with pytest.raises(KeyError):
        t.read(branch="c")


def test_staged_versions_publish_once_and_expire(spark, work_dir):
    t = LakeTable.create(spark, f"{work_dir}/t", SCHEMA)
    t.append(sample(spark))
    t.delete_where(F.col("id") == 1, stage_id="s1")
    assert t.read().count() == 6 and t.read(stage_id="s1").count() == 5
    t.publish(stage_id="s1")
    with pytest.raises(ValueError):
        t.publish(stage_id="s1")
    t.append(rows(spark, [(9, "Queens", None, 9.0)]), stage_id="s2")
    staged_files = [f["path"] for f in t.snapshots[t.version_of_stage("s2")]["added"]]
    report = t.expire(older_than=t.now(), retain_last=100)
    assert t.read().count() == 5
    assert all(not path_exists(spark, p) for p in staged_files)
    assert report["expired_versions"] >= 1
    assert all(path_exists(spark, f["path"]) for f in t.live_files(t.head()))


def test_replay_publish_when_main_moved(spark, work_dir):
    t = LakeTable.create(spark, f"{work_dir}/t", SCHEMA)
    t.append(sample(spark))
    t.append(rows(spark, [(7, "Queens", None, 1.0)]), stage_id="add")
    t.append(rows(spark, [(8, "Queens", None, 1.0)]))
    t.publish(stage_id="add")
    assert sorted(r.id for r in t.read().collect())[-2:] == [7, 8]
    t.delete_where(F.col("id") == 7, stage_id="del")
    t.append(rows(spark, [(10, "Queens", None, 1.0)]))
    with pytest.raises(ValueError):
        t.publish(stage_id="del")


def test_rollback_keeps_current_schema(spark, work_dir):
    t = LakeTable.create(spark, f"{work_dir}/t", SCHEMA)
    first = t.append(sample(spark))
    t.add_column("extra", T.FloatType())
    t.delete_where(F.col("id") > 2)
    t.rollback(first)
    df = t.read()
    assert df.count() == 6 and df.columns[-1] == "extra"
    assert [m["action"] for m in t.moves if m["ref"] == "main"][-1] == "rollback"


def test_required_fields_fail_the_write(spark, work_dir):
    schema = T.StructType([T.StructField("level", T.StringType(), False),
                           T.StructField("stack", T.ArrayType(T.StringType(), False))])
    t = LakeTable.create(spark, f"{work_dir}/t", schema)
    t.append(spark.createDataFrame([("info", ["a"]), ("error", None)], "level string, stack array<string>"))
    head = t.head()
    with pytest.raises(Exception):
        t.append(spark.createDataFrame([(None, ["a"])], "level string, stack array<string>"))
    with pytest.raises(Exception):
        t.append(spark.createDataFrame([("x", ["a", None])], "level string, stack array<string>"))
    assert t.head() == head and t.read().count() == 2


def test_file_append_checks_before_commit(spark, work_dir):
    t = LakeTable.create(spark, f"{work_dir}/t", SCHEMA)
    files = write_data_files(sample(spark), f"{work_dir}/staging")
    bad = [dict(files[0], record_count=files[0]["record_count"] + 1)] + files[1:]
    with pytest.raises(ValueError):
        append_files(t, bad, SCHEMA)
    assert t.read().count() == 0
    append_files(t, files, SCHEMA)
    assert multiset(t.read()) == multiset(sample(spark))


def test_sized_write_and_compaction_keep_rows(spark, work_dir):
    t = LakeTable.create(spark, f"{work_dir}/t", SCHEMA)
    data = spark.range(60000).select(F.col("id"), F.lit("Queens").alias("borough"),
                                     F.lit(None).cast("timestamp").alias("ts"), F.rand(1).alias("amount"))
    t.set_property(TARGET_FILE_SIZE, str(64 * 1024))
    t.append(data.repartition(40))
    t.unset_property(TARGET_FILE_SIZE)
    sizes = [f["file_size"] for f in t.live_files(t.head())]
    assert max(sizes) <= 64 * 1024 * 1.25
    if sum(sizes) > 5 * 64 * 1024:
        assert sum(size < 32 * 1024 for size in sizes) <= len(sizes) / 5
    t.append(data.repartition(30))
    t.compact(1024 * 1024)
    files = t.live_files(t.head())
    assert sum(f["record_count"] for f in files) == 120000
    assert len(files) < 10


def test_file_profile_and_history_jobs(spark, data_dir):
    import os

    from tidepool.plans import trips as T
    base = os.path.join(data_dir, "odd")
    profile = T.trips_file_profile(spark, base).collect()
    total = spark.read.parquet(os.path.join(base, "trips.parquet")).count()
    assert sum(r.record_count for r in profile) == total
    assert all(r.min_pickup is None or r.min_pickup.date() == r.pickup_day for r in profile)
    history = T.taxi_cleanup_history(spark, base).collect()
    ops = [r.operation for r in history]
    assert ops[0] in ("delete", "overwrite") and ops.count("schema") == 6 and "overwrite" in ops
    assert [r.committed_at for r in history] == sorted((r.committed_at for r in history), reverse=True)


def test_bounded_delete_decides_files_from_partitions(spark, work_dir):
    t = LakeTable.create(spark, f"{work_dir}/t", SCHEMA, [PartitionField("ts", "day")])
    t.append(sample(spark))
    day_start = dt.datetime(2024, 3, 2, tzinfo=UTC)
    live = t.live_files(t.head())
    whole = t.wholly_matching(t.prune(live, [("ts", "<", day_start)]), [("ts", "<", day_start)])
    assert {f["partition"][t.partition_key("ts", "day")] for f in whole} == {"2024-03-01"}
    t.delete_bounds([("ts", "<", day_start)])
    snap = t.snapshots[t.head()]
    assert snap["action"] == "delete" and snap["added"] == []
    assert sorted(r.id for r in t.read().collect()) == [2, 4, 5]
    t.delete_bounds([("ts", "<", dt.datetime(2024, 3, 2, 12, tzinfo=UTC))])
    assert sorted(r.id for r in t.read().collect()) == [4, 5]  # 2 was picked up at 10:00 on 03-02
    t.delete_bounds([("ts", "<=", dt.datetime(2024, 3, 10, 10, tzinfo=UTC))])
    assert sorted(r.id for r in t.read().collect()) == [4]


def test_large_expiries_delete_on_executors(spark, work_dir):
    t = LakeTable.create(spark, f"{work_dir}/t", SCHEMA)
    t.append(sample(spark).repartition(6))
    old = [f["path"] for f in t.live_files(t.head())]
    t.overwrite(sample(spark).where("id > 3"))
    report = t.expire(older_than=t.now(), retain_last=1, driver_delete_limit=0)
    assert report["deleted_files"] == len(old)
    assert not any(path_exists(spark, p) for p in old)
    assert sorted(r.id for r in t.read().collect()) == [4, 5]


def test_log_checkpoint_is_read_with_later_commits(spark, work_dir):
    import tidepool.lake.table as table_module
    t = LakeTable.create(spark, f"{work_dir}/t", SCHEMA)
    t.append(sample(spark))
    t.checkpoint_log()
    t.delete_where(F.col("id") == 1)
    t.create_branch("b")
    reopened = LakeTable(spark, t.root)
    assert reopened.head() == t.head() and reopened.head("b") == t.head("b")
    assert multiset(reopened.read()) == multiset(t.read())
    assert [e["seq"] for e in reopened._entries] == [e["seq"] for e in t._entries]
    assert any(name.startswith("checkpoint-") for name in os.listdir(f"{work_dir}/t/_log"))
    assert table_module.LOG_CHECKPOINT_INTERVAL >= 1


def test_update_rewrites_only_files_with_matching_rows(spark, work_dir):
    t = LakeTable.create(spark, f"{work_dir}/t", SCHEMA, [PartitionField("ts", "day")])
    t.append(sample(spark))
    before = {f["path"] for f in t.live_files(t.head())}
    t.update({"amount": F.col("amount") * 10}, where=F.col("id") == 5)
    snap = t.snapshots[t.head()]
    assert len(snap["removed"]) == 1 and len(snap["added"]) == 1
    assert before - set(snap["removed"]) <= {f["path"] for f in t.live_files(t.head())}
    got = {r.id: r.amount for r in t.read().collect()}
    assert got[5] == 50.0 and got[1] == 1.0 and got[4] is None
    t.update({"amount": F.lit(0.0)}, where=F.col("amount") > 1000)
    assert {r.id: r.amount for r in t.read().collect()} == got


def test_partition_values_that_need_escaping(spark, work_dir):
    levels = ["a b", "50%", "a=b", "a/b", "a:b", "a+b", "%41", "é"]
    data = spark.createDataFrame([(level, i) for level in levels for i in range(2)], "level string, i int")
    table = LakeTable.create(spark, f"{work_dir}/odd levels", data.schema, [PartitionField("level")])
    table.append(data)
    assert multiset(table.read()) == multiset(data)
    assert multiset(table.scan([("level", "=", "%41")])) == multiset(data.where("level = '%41'"))
    table.delete_where((F.col("level") == "a b") | ((F.col("level") == "50%") & (F.col("i") == 0)))
    assert multiset(table.read()) == multiset(data.where("level <> 'a b' and not (level = '50%' and i = 0)"))


def test_insert_by_position_with_repeated_source_names(spark, work_dir):
    table = LakeTable.create(spark, f"{work_dir}/t", spark.createDataFrame([], "a int, b int").schema)
    table.insert_by_position(spark.range(1).selectExpr("1 as x", "2 as x"))
    assert [tuple(r) for r in table.read().collect()] == [(1, 2)]


class _RowsOfTasks(AccumulatorParam):
    def zero(self, value):
        return {}

    def addInPlace(self, one, other):
        return {task: one.get(task, 0) + other.get(task, 0) for task in one | other}


def test_no_task_reads_the_whole_input_to_size_files(spark, work_dir):
    most = spark.sparkContext.accumulator({}, _RowsOfTasks())

    def seen(batches):
        for batch in batches:
            task = TaskContext.get()
            most.add({(task.stageId(), task.partitionId()): batch.num_rows})
            yield batch

    data = spark.range(0, 4000, 1, 4).mapInArrow(seen, "id long")
    table = LakeTable.create(spark, f"{work_dir}/t", data.schema, properties={TARGET_FILE_SIZE: str(1 << 20)})
    table.append(data)
    assert table.read().count() == 4000 and max(most.value.values()) == 1000
