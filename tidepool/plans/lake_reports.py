"""Reports over the exported version log of the lake's tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidepool.lake import history
from tidepool.sources.tables import read_table

EXPIRY_CUTOFF = dt.datetime(2024, 3, 7, tzinfo=dt.timezone.utc)


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, base_dir, "table_snapshots"), read_table(spark, base_dir, "ref_log"),
            read_table(spark, base_dir, "snapshot_files"))


def snapshots_report(spark: SparkSession, base_dir: str) -> DataFrame:
    snaps, _, files = _inputs(spark, base_dir)
    return history.snapshots_report(snaps, files)


def history_report(spark: SparkSession, base_dir: str) -> DataFrame:
    snaps, refs, _ = _inputs(spark, base_dir)
    return history.history_report(snaps, refs)


def refs_report(spark: SparkSession, base_dir: str) -> DataFrame:
    _, refs, _ = _inputs(spark, base_dir)
    return history.ref_heads(refs)


def current_data_files(spark: SparkSession, base_dir: str) -> DataFrame:
    snaps, refs, files = _inputs(spark, base_dir)
    return history.current_data_files(snaps, refs, files)


def version_live_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    snaps, _, files = _inputs(spark, base_dir)
    return history.version_live_totals(snaps, files)


def staged_versions_report(spark: SparkSession, base_dir: str) -> DataFrame:
    snaps, refs, _ = _inputs(spark, base_dir)
    return history.staged_versions_report(snaps, refs)


def publish_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    snaps, refs, files = _inputs(spark, base_dir)
    return history.publish_decisions(snaps, refs, files)


def expire_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files only expired versions use, for a 2024-03-07 cutoff keeping the last 5 of main."""
    snaps, refs, files = _inputs(spark, base_dir)
    return history.expire_versions(snaps, refs, files, EXPIRY_CUTOFF, retain_last=5)


def downstream_refresh_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partitions that jobs reading a table must recompute since its newest tag."""
    return history.downstream_refresh_plan(*_inputs(spark, base_dir))


def small_file_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.small_file_candidates(current_data_files(spark, base_dir))


def table_partition_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.table_partition_profile(current_data_files(spark, base_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Chains by recursion over present parents; an independent statement of the
# jump-pointer ancestry the jobs use.
_CHAINS = """
    WITH RECURSIVE chain(table_name, v, a, dist) AS (
        SELECT table_name, snapshot_id, snapshot_id, 0 FROM table_snapshots
        UNION ALL
        SELECT c.table_name, c.v, s.parent_id, c.dist + 1
        FROM chain c
        JOIN table_snapshots s ON s.table_name = c.table_name AND s.snapshot_id = c.a
        JOIN table_snapshots p ON p.table_name = s.table_name AND p.snapshot_id = s.parent_id
    )"""
_LIVE = _CHAINS + """,
    events AS (SELECT DISTINCT f.snapshot_id AS a, f.file_path, f.status, s.table_name
               FROM snapshot_files f JOIN table_snapshots s ON s.snapshot_id = f.snapshot_id),
    ranked AS (SELECT c.table_name, c.v, e.file_path, e.status,
                      row_number() OVER (PARTITION BY c.table_name, c.v, e.file_path
                                         ORDER BY c.dist ASC, (e.status = 'added') DESC) AS rn
               FROM chain c JOIN events e ON e.table_name = c.table_name AND e.a = c.a),
    live AS (SELECT table_name, v, file_path FROM ranked WHERE rn = 1 AND status = 'added'),
    attrs AS (SELECT file_path, first(partition_key) AS partition_key, max(record_count) AS record_count,
                     max(file_size_in_bytes) AS file_size_in_bytes FROM snapshot_files GROUP BY file_path),
    moves AS (SELECT DISTINCT table_name, ref_name, moved_at, snapshot_id, action FROM ref_log),
    heads AS (SELECT table_name, ref_name, snapshot_id, action, moved_at,
                     row_number() OVER (PARTITION BY table_name, ref_name
                                        ORDER BY moved_at DESC, snapshot_id DESC NULLS LAST, action DESC) AS rn,
                     bool_or(action = 'tag') OVER (PARTITION BY table_name, ref_name) AS is_tag
              FROM moves),
    live_refs AS (SELECT table_name, ref_name, snapshot_id, is_tag FROM heads WHERE rn = 1 AND action <> 'drop'),
    main_head AS (SELECT table_name, snapshot_id AS head FROM live_refs WHERE ref_name = 'main')"""

SNAPSHOTS_REPORT_SQL = """
    SELECT s.table_name, s.snapshot_id, s.parent_id, s.committed_at, s.operation,
           count(f.file_path) FILTER (WHERE f.status = 'added') AS added_files,
           count(f.file_path) FILTER (WHERE f.status = 'deleted') AS deleted_files,
           coalesce(sum(f.record_count) FILTER (WHERE f.status = 'added'), 0) AS added_records,
           coalesce(sum(f.record_count) FILTER (WHERE f.status = 'deleted'), 0) AS deleted_records,
           s.summary['wap.id'] AS wap_id
    FROM table_snapshots s LEFT JOIN snapshot_files f ON f.snapshot_id = s.snapshot_id
    GROUP BY s.table_name, s.snapshot_id, s.parent_id, s.committed_at, s.operation, s.summary"""
REFS_REPORT_SQL = _LIVE + """
    SELECT table_name, ref_name, CASE WHEN is_tag THEN 'TAG' ELSE 'BRANCH' END AS ref_type, snapshot_id
    FROM live_refs"""
HISTORY_REPORT_SQL = _LIVE + """
    SELECT m.table_name, m.moved_at AS made_current_at, m.snapshot_id, s.parent_id,
           coalesce(m.snapshot_id = h.head, false)
             OR EXISTS (SELECT 1 FROM chain c WHERE c.table_name = m.table_name AND c.v = h.head
                        AND c.a = m.snapshot_id) AS is_current_ancestor
    FROM moves m
    LEFT JOIN table_snapshots s ON s.table_name = m.table_name AND s.snapshot_id = m.snapshot_id
    LEFT JOIN main_head h ON h.table_name = m.table_name
    WHERE m.ref_name = 'main' AND m.action IN ('create', 'commit', 'cherrypick', 'rollback')"""
CURRENT_DATA_FILES_SQL = _LIVE + """
    SELECT DISTINCT l.table_name, l.file_path, a.partition_key, a.record_count, a.file_size_in_bytes
    FROM live l JOIN main_head h ON h.table_name = l.table_name AND h.head = l.v
    JOIN attrs a ON a.file_path = l.file_path"""
VERSION_LIVE_TOTALS_SQL = _LIVE + """
    SELECT s.table_name, s.snapshot_id, count(a.file_path) AS live_files,
           coalesce(sum(a.record_count), 0) AS live_records, coalesce(sum(a.file_size_in_bytes), 0) AS live_bytes
    FROM table_snapshots s
    LEFT JOIN live l ON l.table_name = s.table_name AND l.v = s.snapshot_id
    LEFT JOIN attrs a ON a.file_path = l.file_path
    GROUP BY s.table_name, s.snapshot_id"""
STAGED_VERSIONS_REPORT_SQL = """
    SELECT s.table_name, s.snapshot_id, s.summary['wap.id'] AS wap_id, s.parent_id, s.committed_at
    FROM table_snapshots s
    WHERE map_contains(s.summary, 'wap.id')
      AND NOT EXISTS (SELECT 1 FROM ref_log r WHERE r.table_name = s.table_name AND r.snapshot_id = s.snapshot_id)"""
PUBLISH_DECISIONS_SQL = _LIVE + f""",
    staged AS ({STAGED_VERSIONS_REPORT_SQL})
    SELECT st.table_name, st.snapshot_id, st.wap_id,
           CASE WHEN h.head IS NOT NULL AND st.parent_id = h.head THEN 'fast_forward'
                WHEN NOT EXISTS (SELECT 1 FROM snapshot_files f WHERE f.snapshot_id = st.snapshot_id
                                 AND f.status = 'deleted') THEN 'replay'
                ELSE 'refuse' END AS decision
    FROM staged st LEFT JOIN main_head h ON h.table_name = st.table_name"""
EXPIRE_VERSIONS_SQL = _LIVE + """,
    kept AS (
        SELECT table_name, snapshot_id AS v FROM table_snapshots
        WHERE committed_at >= TIMESTAMPTZ '2024-03-07 00:00:00+00'
        UNION SELECT table_name, snapshot_id FROM live_refs
        UNION SELECT c.table_name, c.a FROM chain c JOIN main_head h ON h.table_name = c.table_name AND c.v = h.head
              WHERE c.dist < 5),
    expired AS (SELECT table_name, snapshot_id AS v FROM table_snapshots
                EXCEPT SELECT table_name, v FROM kept)
    SELECT DISTINCT l.table_name, l.file_path FROM live l JOIN expired e ON e.table_name = l.table_name AND e.v = l.v
    EXCEPT
    SELECT l.table_name, l.file_path FROM live l JOIN kept k ON k.table_name = l.table_name AND k.v = l.v"""
DOWNSTREAM_REFRESH_PLAN_SQL = _LIVE + """,
    tags AS (SELECT table_name, ref_name, snapshot_id,
                    row_number() OVER (PARTITION BY table_name ORDER BY moved_at DESC, ref_name DESC) AS place
             FROM heads WHERE rn = 1 AND action <> 'drop' AND is_tag),
    compared AS (SELECT t.table_name, t.ref_name AS tag_name, t.snapshot_id AS tagged, h.head
                 FROM tags t JOIN main_head h ON h.table_name = t.table_name
                 WHERE t.place = 1 AND t.snapshot_id <> h.head),
    one_sided AS (SELECT p.table_name, p.tag_name, c.a
                  FROM compared p JOIN chain c ON c.table_name = p.table_name AND c.v IN (p.tagged, p.head)
                  GROUP BY 1, 2, 3 HAVING count(*) = 1)
    SELECT o.table_name, f.partition_key, o.tag_name, count(DISTINCT o.a) AS changes
    FROM one_sided o
    JOIN table_snapshots s ON s.table_name = o.table_name AND s.snapshot_id = o.a AND s.operation IS DISTINCT FROM 'replace'
    JOIN snapshot_files f ON f.snapshot_id = o.a
    GROUP BY 1, 2, 3"""
TABLE_PARTITION_PROFILE_SQL = f"""
    SELECT table_name, partition_key, count(*) AS file_count, sum(record_count) AS record_count,
           sum(file_size_in_bytes) AS total_bytes
    FROM ({CURRENT_DATA_FILES_SQL}) GROUP BY 1, 2"""
SMALL_FILE_CANDIDATES_SQL = f"""
    SELECT table_name, partition_key, count(*) AS small_files, sum(file_size_in_bytes) AS small_bytes,
           sum(record_count) AS small_records
    FROM ({CURRENT_DATA_FILES_SQL}) WHERE file_size_in_bytes < 5242880 GROUP BY 1, 2 HAVING count(*) >= 2"""
