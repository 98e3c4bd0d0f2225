"""Work on a table's whole history: row changes between versions, erasure of rows, and files that no version uses."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.lake.table import LakeTable, _delete_files, data_file


def row_changes(table: LakeTable, after: int, upto: int | None = None) -> DataFrame:
    """Rows that versions removed or added after version ``after``, up to ``upto`` (main's head by default).

    Adds change_type (delete or insert) and change_ordinal, which counts the
    versions that may change rows from 1. Rows copied into a new file cancel
    out and are not listed; repeated rows are listed as often as they changed.
    Only files that a version added or removed are read.
    """
    line = table.ancestors(upto or table.head())
    if after not in line:
        raise ValueError(f"version {after} is no ancestor of version {line[0]}")
    sides, ordinal = [], 0
    for version in reversed(line[:line.index(after)]):
        snapshot = table.snapshots[version]
        if snapshot["action"] in ("schema", "replace"):
            continue
        ordinal += 1
        gone = set(snapshot["removed"] or [])
        removed = [f for f in table.live_files(snapshot["parent"]) if f["path"] in gone]
        for files, sign in ((removed, 1), (snapshot["added"] or [], -1)):
            if files:
                sides.append(table._read_files(files, table.schema).withColumns({"change_ordinal": F.lit(ordinal), "_sign": F.lit(sign)}))
    if not sides:
        empty = table._read_files([], table.schema)
        return empty.withColumns({"change_type": F.lit("delete"), "change_ordinal": F.lit(0)})
    rows = sides[0]
    for side in sides[1:]:
        rows = rows.unionByName(side)
    columns = [F.col(f"`{name}`") for name in table.schema.names]
    net = rows.groupBy(*columns, "change_ordinal").agg(F.sum("_sign").alias("_net")).where("_net <> 0")
    times = F.explode(F.sequence(F.lit(1).cast("long"), F.abs("_net")))
    kind = F.when(F.col("_net") > 0, "delete").otherwise("insert")
    return net.select(*columns, kind.alias("change_type"), "change_ordinal", times.alias("_copy")).drop("_copy")


def erase_rows(table: LakeTable, condition: Column) -> dict:
    """Remove rows from every branch, tag, version and data file of a table; NULL keeps a row.

    Branches get a new version without the rows, and tags move to such a
    version. All versions that still hold any of them are dropped with their
    files, unpublished staged ones too. Erasing again changes nothing.
    """
    files = {f["path"]: f for v in table.snapshots for f in table.live_files(v)}
    hit = F.coalesce(condition, F.lit(False))
    holding = {r["_file"] for r in table._read_files([*files.values()], table.schema, with_file=True).where(hit).select("_file").distinct().collect()}
    if not holding:
        return {"expired_versions": 0, "deleted_files": 0, "left_paths": []}

    def holds(version: int) -> bool:
        return any(f["path"] in holding for f in table.live_files(version))

    for name, version in sorted(table.refs.items()):
        if holds(version) and table.ref_kinds[name] == "BRANCH":
            table.delete_where(condition, branch=name)
        elif holds(version):
            passing = f"erase-{uuid.uuid4().hex}"
            table.create_branch(passing, version)
            table.create_tag(name, table.delete_where(condition, branch=passing))
            table.drop_branch(passing)
    return table.drop_versions([v for v in table.snapshots if holds(v)])


def remove_orphan_files(table: LakeTable) -> DataFrame:
    """Delete data files below the table's folder that were written before now and that no version uses.

    Returns file_path and record_count of each. The folder is listed by Spark;
    versions of all branches and staged versions count as using their files.
    Only files written by this process are deleted and reported.
    """
    spark, began = table.spark, table.now()
    folder = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(table._data_dir)
    listed = folder.where(F.col("modificationTime") <= F.lit(began)).select(data_file().alias("file_path"))
    used = spark.createDataFrame([(p,) for p in {f["path"] for v in table.snapshots for f in table.live_files(v)}], "file_path string")
    paths = [r.file_path for r in listed.join(used, "file_path", "left_anti").collect()]
    counts = []
    if paths:
        rows = spark.read.schema(table.schema.physical_struct()).parquet(*paths).groupBy(data_file().alias("path")).count()
        counts = [(r.path, r["count"]) for r in rows.collect()]
    _delete_files(spark, paths)
    return spark.createDataFrame(counts, "file_path string, record_count long")
