"""Batch scans of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Lazy: Catalyst pushes later filters and column lists into the scan.
    """
    return spark.read.parquet(table_path(base_dir, name))


def read_json_document(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a multi-line JSON document (one array of objects, or one object).

    Without a schema the types are inferred, which costs an extra pass over
    the input. Each file is parsed whole by one task, so exports should be
    split into many files when they grow.
    """
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
