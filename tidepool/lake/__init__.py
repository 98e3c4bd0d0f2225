"""Versioned Parquet tables: a small convention, not a storage engine.

A table is a folder::

    <root>/_log/    append-only log, one Parquet row per commit, written by Spark
    <root>/data/    immutable data files, one sub-folder per write

A version is a set of data files. Every commit writes its data first and its
log row last, so a failed job leaves nothing visible. Branches, staged
(audit) versions, rollback and expiry are rows of the same log. Reads group
files by the schema they were written under and conform each group to the
table's columns by column id, so renames, widening and added columns never
rewrite data.
"""

from tidepool.lake.table import LakeTable, PartitionField

__all__ = ["LakeTable", "PartitionField"]
