"""Write data files first, check them, then add them to a table in one commit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.lake.table import MAIN, LakeTable, data_file


def write_data_files(df: DataFrame, out: str) -> list[dict]:
    """Write Parquet files below ``out``; return path, rows and bytes of each (one Spark job)."""
    df.write.parquet(out)
    stats = (
        df.sparkSession.read.schema(df.schema).parquet(out)
        .select(data_file().alias("path"), F.col("_metadata.file_size").alias("size"))
        .groupBy("path", "size").count().collect()
    )
    return [{"path": r.path, "record_count": int(r["count"]), "file_size": int(r.size)} for r in stats]


def _same_columns(found: T.StructType, wanted: T.StructType) -> bool:
    return [(f.name, f.dataType.simpleString()) for f in found.fields] == \
        [(f.name, f.dataType.simpleString()) for f in wanted.fields]


def check_files(table: LakeTable, files: list[dict]) -> None:
    """Raise unless every file has the table's columns and the row count recorded for it."""
    spark = table.spark
    wanted = table.schema.physical_struct()
    for f in files:
        found = spark.read.parquet(f["path"]).schema
        if not _same_columns(found, wanted):
            raise ValueError(f"{f['path']} has columns {found.simpleString()}, table has {wanted.simpleString()}")
    if not files:
        return
    counted = (
        spark.read.schema(wanted).parquet(*[f["path"] for f in files])
        .groupBy(data_file().alias("path")).count().collect()
    )
    by_path = {r.path: r["count"] for r in counted}
    for f in files:
        if by_path.get(f["path"], 0) != f["record_count"]:
            raise ValueError(f"{f['path']} holds {by_path.get(f['path'], 0)} rows, expected {f['record_count']}")


def append_files(table: LakeTable, files: list[dict], schema: T.StructType | None = None,
                 branch: str = MAIN) -> int:
    """Check finished files and add them all to ``table`` as one append version.

    A failed check raises before anything is committed, leaving the table
    as it was. Only unpartitioned tables take outside files.
    """
    if table.spec.fields:
        raise ValueError("outside files can only be added to an unpartitioned table")
    if schema is not None and not _same_columns(schema, table.schema.physical_struct()):
        raise ValueError("declared schema differs from the table's")
    check_files(table, files)
    entries = [{"path": f["path"], "schema_id": table.schema.schema_id, "spec_id": table.spec.spec_id,
                "partition": {}, "record_count": f["record_count"], "file_size": f["file_size"]} for f in files]
    return table.commit_files(entries, branch=branch)
