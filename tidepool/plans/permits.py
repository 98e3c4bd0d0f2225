"""Film permit jobs: JSON export scan, counts, and write-audit-publish on branches and stages."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.lake.table import MAIN, LakeTable
from tidepool.operators.audit import audit_passes, value_set_audit
from tidepool.schemas import PERMIT_COLUMNS, PERMIT_SCHEMA
from tidepool.session import new_work_dir
from tidepool.sources.json_export import write_json_array_documents
from tidepool.sources.tables import read_json_document, read_table

# The boroughs a permit table holds once Manhattan is removed.
EXPECTED_BOROUGHS = ["Queens", "Brooklyn", "Bronx", "Staten Island"]
log = logging.getLogger("tidepool.permits")

ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"  # a zone is not applied


def permits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "permits").select(*PERMIT_COLUMNS)


def permits_table(spark: SparkSession, base_dir: str, label: str) -> LakeTable:
    """Save the permits as a table of 14 text columns (version 2 of a new table)."""
    table = LakeTable.create(spark, f"{new_work_dir(spark, label)}/permits", PERMIT_SCHEMA)
    table.append(permits(spark, base_dir))
    return table


def borough_audit(df: DataFrame) -> DataFrame:
    return value_set_audit(df, "borough", EXPECTED_BOROUGHS)


def permits_borough_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Permits per exact borough value, NULL its own group."""
    return permits(spark, base_dir).groupBy("borough").agg(F.count(F.lit(1)).alias("permits"))


def permits_borough_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boroughs left after removing Manhattan, labelled ok, missing or unexpected."""
    df = permits(spark, base_dir)
    left = df.where(~F.coalesce(F.col("borough") == "Manhattan", F.lit(False)))
    return borough_audit(left)


def permits_by_category_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Permits and distinct permit events per category and start month."""
    df = permits(spark, base_dir)
    month = F.when(F.length("startdatetime") >= 7, F.substring("startdatetime", 1, 7))
    return df.groupBy("category", month.alias("start_month")).agg(
        F.count(F.lit(1)).alias("permits"),
        F.count_distinct("eventid").alias("distinct_events"),
    )


def permits_json_infer_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the permits as a multi-line JSON array document and read it back, inferring the schema."""
    out = new_work_dir(spark, "permit-export")
    write_json_array_documents(permits(spark, base_dir), out)
    read = read_json_document(spark, out)
    return read.select(*[
        (F.col(c) if c in read.columns else F.lit(None)).cast("string").alias(c) for c in PERMIT_COLUMNS
    ])


def permit_exports(spark: SparkSession, base_dir: str) -> list[tuple[dt.date, DataFrame]]:
    """The permits as two exports saw them: the earlier one before parking for coming events was known, the later one without old events."""
    df = permits(spark, base_dir)
    unknown = F.coalesce(F.col("startdatetime") >= "2024-03-10", F.lit(False))
    return [(dt.date(2024, 3, 10), df.where("enteredon < '2024-03-10'").withColumn("parkingheld", F.when(~unknown, F.col("parkingheld")))),
            (dt.date(2024, 3, 20), df.where("enteredon < '2024-03-20' AND enddatetime >= '2024-03-08'"))]


def permits_history(spark: SparkSession, base_dir: str) -> LakeTable:
    """A table of every state of a permit, with one version for each merged export."""
    schema = T.StructType(PERMIT_SCHEMA.fields + [T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())])
    table = LakeTable.create(spark, f"{new_work_dir(spark, 'permit-history')}/permits", schema)
    for day, export in permit_exports(spark, base_dir):
        table.merge_export(export, day)
    return table


def permits_history_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state of each permit with the dates between which exports held it."""
    return permits_history(spark, base_dir).read()


def stage_branch_delete(table: LakeTable, branch: str, predicate) -> None:
    """Fork a branch from main and delete rows there; main is untouched."""
    table.create_branch(branch)
    table.delete_where(predicate, branch=branch)


def audit_and_publish_branch(table: LakeTable, branch: str) -> dict:
    """Audit a branch's boroughs; publish its commit to main on pass, drop it on fail."""
    passed, bad = audit_passes(borough_audit(table.read(branch=branch)))
    if passed:
        table.publish(version=table.head(branch))
        return {"published": True, "violations": []}
    table.drop_branch(branch)
    violations = [(r.borough, r.status) for r in bad]
    log.warning("audit of branch %s failed; dropped it. Differences: %s", branch, violations)
    return {"published": False, "violations": violations}


def read_permits_branch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The head of a branch where exact 'Manhattan' rows were deleted; main still holds them.

    The branch can be named as a branch, as a version (``version="no_manhattan"``)
    or with the table-suffix spelling ``branch_no_manhattan``; all read the same head.
    """
    table = permits_table(spark, base_dir, "permits-branch-read")
    stage_branch_delete(table, "no_manhattan", F.col("borough") == "Manhattan")
    return table.read(branch="no_manhattan")


def permits_branch_audit_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage a Manhattan delete on a branch, audit, publish or drop; then a LIKE '%' branch that fails."""
    table = permits_table(spark, base_dir, "permits-wap-branch")
    stage_branch_delete(table, "etl_job_42", F.col("borough") == "Manhattan")
    audit_and_publish_branch(table, "etl_job_42")
    stage_branch_delete(table, "etl_job_43", F.col("borough").like("%"))
    audit_and_publish_branch(table, "etl_job_43")
    return table.read(branch=MAIN)


def discard_like_all_branch(spark: SparkSession, base_dir: str) -> DataFrame:
    """A branch deleting every permit with a borough fails the audit and is dropped.

    Returns the branch's rows as they were just before the drop: the rows
    whose borough is NULL. The branch's files stay until versions expire.
    """
    table = permits_table(spark, base_dir, "permits-discard")
    stage_branch_delete(table, "like_all", F.col("borough").like("%"))
    staged = table.head("like_all")
    audit_and_publish_branch(table, "like_all")
    return table.read(version=staged)


def permits_staged_audit_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two changes staged under audit ids; the passing one is published, the rest expire."""
    table = permits_table(spark, base_dir, "permits-wap-stage")
    table.delete_where(F.col("borough") == "Manhattan", stage_id="wap-delete-manhattan")
    _audit_stage(table, "wap-delete-manhattan")
    one = spark.createDataFrame(
        # A made-up permit row inserted by position.
        [("Manhattan", "Film", "1", "United States of America", "2024-03-29T07:00:00.000",
          "2024-03-26T10:17:12.000", "Mayor's Office of Media & Entertainment", "999001", "Shooting Permit",
          "SOME STREET between A AVENUE and B AVENUE", "5", "2024-03-29T06:00:00.000", "Feature", "07040")],
        PERMIT_SCHEMA)
    table.insert_by_position(one, stage_id="wap-insert-manhattan")
    _audit_stage(table, "wap-insert-manhattan")
    table.expire(older_than=table.now(), retain_last=100)
    return table.read(branch=MAIN)


def _audit_stage(table: LakeTable, stage_id: str) -> bool:
    passed, bad = audit_passes(borough_audit(table.read(stage_id=stage_id)))
    if passed:
        table.publish(stage_id=stage_id)
    else:
        log.warning("audit of staged version %s failed; left unpublished. Differences: %s",
                    stage_id, [(r.borough, r.status) for r in bad])
    return passed


def permits_per_zip_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Permits in force per zip code and calendar day.

    A permit adds one where it begins and takes one away after its last day;
    the running sum then holds until the zip code's next change. So a permit
    costs two rows for each of its zip codes, however long it runs.
    """
    copies = read_table(spark, base_dir, "permits").select("eventid", "zipcode_s", "startdatetime", "enddatetime").dropDuplicates(["eventid"])
    times = copies.select("zipcode_s", *(F.when(F.col(c).rlike(ISO_TIME), F.try_to_timestamp(F.replace(F.substring(c, 1, 19), F.lit("T"), F.lit(" ")))).alias(f"{c}_at")
                                         for c in ("startdatetime", "enddatetime")), "startdatetime", "enddatetime")
    # Fractions of a second only matter between equal seconds, where their text is in order.
    begins, ends = (F.struct(f"{c}_at", F.regexp_extract(c, r"\.\d+", 0)) for c in ("startdatetime", "enddatetime"))
    valid = times.where(F.col("startdatetime_at").isNotNull() & F.col("enddatetime_at").isNotNull() & (begins <= ends))
    zips = F.array_distinct(F.filter(F.transform(F.split("zipcode_s", ","), lambda z: F.regexp_replace(z, r"^\s+|\s+$", "")), lambda z: z != ""))
    first, last = F.to_date("startdatetime_at"), F.to_date("enddatetime_at")
    changes = valid.select(F.explode(zips).alias("zip_code"), first.alias("first"), last.alias("last")).select("zip_code", F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("change")), F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("change")))).alias("c"))
    line = Window.partitionBy("zip_code").orderBy("day")
    spans = (changes.groupBy("zip_code", "c.day").agg(F.sum("c.change").alias("change"))
             .select("zip_code", "day", F.sum("change").over(line).alias("permits"), F.lead("day").over(line).alias("until")).where("permits > 0"))
    return spans.select("zip_code", F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"), "permits")


# ---------------------------------------------------------------- reference SQL (DuckDB)
_EXPECTED_VALUES = ", ".join(f"('{b}')" for b in EXPECTED_BOROUGHS)
_NO_MANHATTAN = "SELECT * FROM permits WHERE borough IS DISTINCT FROM 'Manhattan'"
_AUDIT_PASSES = f"""(NOT EXISTS (SELECT 1 FROM ({_NO_MANHATTAN}) WHERE borough IS NULL
                               OR borough NOT IN (SELECT * FROM (VALUES {_EXPECTED_VALUES})))
                   AND (SELECT count(DISTINCT borough) FROM ({_NO_MANHATTAN})) = {len(EXPECTED_BOROUGHS)})"""

PERMITS_BOROUGH_COUNTS_SQL = "SELECT borough, count(*) AS permits FROM permits GROUP BY borough"
PERMITS_BOROUGH_AUDIT_SQL = f"""
    SELECT coalesce(p.borough, e.borough) AS borough,
           CASE WHEN p.present AND e.expected THEN 'ok' WHEN e.expected THEN 'missing' ELSE 'unexpected' END
           AS status
    FROM (SELECT DISTINCT borough, true AS present FROM ({_NO_MANHATTAN})) p
    FULL OUTER JOIN (SELECT borough, true AS expected FROM (VALUES {_EXPECTED_VALUES}) v(borough)) e
      ON p.borough IS NOT DISTINCT FROM e.borough"""
PERMITS_BY_CATEGORY_MONTH_SQL = """
    SELECT category, CASE WHEN length(startdatetime) >= 7 THEN substr(startdatetime, 1, 7) END AS start_month,
           count(*) AS permits, count(DISTINCT eventid) AS distinct_events
    FROM permits GROUP BY 1, 2"""
PERMITS_SQL = "SELECT * FROM permits"
READ_PERMITS_BRANCH_SQL = _NO_MANHATTAN
DISCARD_LIKE_ALL_BRANCH_SQL = "SELECT * FROM permits WHERE borough IS NULL"
PERMITS_AUDIT_PUBLISH_SQL = f"""
    SELECT * FROM ({_NO_MANHATTAN}) WHERE {_AUDIT_PASSES}
    UNION ALL
    SELECT * FROM permits WHERE NOT {_AUDIT_PASSES}"""
PERMITS_PER_ZIP_DAY_SQL = """
    WITH firsts AS (SELECT DISTINCT ON (eventid) * FROM permits),
    timed AS (SELECT zipcode_s, try_cast(startdatetime AS TIMESTAMP) AS s, try_cast(enddatetime AS TIMESTAMP) AS e FROM firsts),
    zips AS (SELECT DISTINCT rowid, trim(z) AS zip_code, s, e FROM (
        SELECT row_number() OVER () AS rowid, unnest(string_split(zipcode_s, ',')) AS z, s, e FROM timed WHERE e >= s))
    SELECT zip_code, CAST(day AS DATE) AS day, count(*) AS permits FROM (
        SELECT zip_code, unnest(generate_series(CAST(s AS DATE), CAST(e AS DATE), INTERVAL 1 DAY)) AS day FROM zips WHERE zip_code <> '') GROUP BY 1, 2"""
PERMITS_HISTORY_MERGE_SQL = f"""
    WITH p AS (SELECT DISTINCT {', '.join(PERMIT_COLUMNS)} FROM permits),
    earlier AS (SELECT * REPLACE (CASE WHEN startdatetime >= '2024-03-10' THEN NULL ELSE parkingheld END AS parkingheld)
                FROM p WHERE enteredon < '2024-03-10'),
    later AS (SELECT * FROM p WHERE enteredon < '2024-03-20' AND enddatetime >= '2024-03-08')
    SELECT *, DATE '2024-03-10' AS valid_from, NULL::DATE AS valid_to FROM (FROM earlier INTERSECT FROM later)
    UNION ALL SELECT *, DATE '2024-03-10', DATE '2024-03-20' FROM (FROM earlier EXCEPT FROM later)
    UNION ALL SELECT *, DATE '2024-03-20', NULL FROM (FROM later EXCEPT FROM earlier)"""
