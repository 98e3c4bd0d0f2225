"""Reports over an exported version log of many lake tables, as Spark jobs.

Inputs are three tables:

* ``snapshots``: snapshot_id, table_name, parent_id, committed_at, operation, summary
* ``refs``: table_name, ref_name, moved_at, snapshot_id, action (moves of branches and tags)
* ``files``: snapshot_id, file_path, status (added / deleted), partition_key, record_count,
  file_size_in_bytes

The live files of a version V are its parent's live files minus the paths V
deletes plus the paths V adds; a missing parent contributes nothing. Files of
one version, such as main's head, are found from that version's own chain.
Reports on every version never list each version's files: each change of a
file is reduced to what it adds to or takes from the live files, and such
changes are summed along chains with jump pointers, in as many join rounds as
the longest chain has binary digits. Every step is a join or an aggregate keyed
by version or file, so no table or chain is gathered into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAIN = "main"
HISTORY_ACTIONS = ("create", "commit", "cherrypick", "rollback")


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a loop result in the shared checkpoint folder to cut its lineage."""
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------- refs
def distinct_moves(refs: DataFrame) -> DataFrame:
    """Ref moves with rows logged twice counted once."""
    return refs.select("table_name", "ref_name", "moved_at", "snapshot_id", "action").distinct()


def ref_heads(refs: DataFrame) -> DataFrame:
    """Live refs: the latest move per (table, ref) by moved_at, ties by larger snapshot_id, unless a drop.

    ref_type is TAG when any move of the pair is a tag, else BRANCH.
    """
    return _live_refs(refs).drop("moved_at")


def _live_refs(refs: DataFrame) -> DataFrame:
    latest = F.max(F.struct("moved_at", "snapshot_id", "action")).alias("last")
    grouped = distinct_moves(refs).groupBy("table_name", "ref_name").agg(
        latest, F.max((F.col("action") == "tag").cast("int")).alias("is_tag"))
    return grouped.where(F.col("last.action") != "drop").select(
        "table_name", "ref_name",
        F.when(F.col("is_tag") == 1, "TAG").otherwise("BRANCH").alias("ref_type"),
        F.col("last.snapshot_id").alias("snapshot_id"), F.col("last.moved_at").alias("moved_at"),
    )


def main_heads(refs: DataFrame) -> DataFrame:
    """(table_name, head): main's current version per table, when main is live."""
    heads = ref_heads(refs.where(F.col("ref_name") == MAIN))
    return heads.select("table_name", F.col("snapshot_id").alias("head"))


# ---------------------------------------------------------------- ancestry
def present_parents(snapshots: DataFrame) -> DataFrame:
    """(table_name, v, parent) with parent NULL unless it is present in the same table."""
    s = snapshots.select("table_name", F.col("snapshot_id").alias("v"), F.col("parent_id").alias("p"))
    known = snapshots.select("table_name", F.col("snapshot_id").alias("p"))
    return s.join(known, ["table_name", "p"], "left_semi").unionByName(
        s.join(known, ["table_name", "p"], "left_anti").withColumn("p", F.lit(None).cast("long"))
    ).select("table_name", "v", F.col("p").alias("parent"))


def _jumps(parents: DataFrame) -> list[DataFrame]:
    """Jumps of 1, 2, 4, ... versions up each chain: (table_name, x, y).

    A chain cannot be longer than the number of versions, which also ends the
    loop on a (corrupt) cycle of parents.
    """
    count = parents.count()
    jumps = [_cut(parents.where("parent IS NOT NULL").select("table_name", F.col("v").alias("x"), F.col("parent").alias("y")))]
    while 2 ** len(jumps) < count and not jumps[-1].isEmpty():
        further = jumps[-1].select("table_name", F.col("x").alias("y"), F.col("y").alias("z"))
        jumps.append(_cut(jumps[-1].join(further, ["table_name", "y"]).select("table_name", "x", F.col("z").alias("y"))))
    return jumps


def ancestry(snapshots: DataFrame, versions: DataFrame, jumps: list[DataFrame] | None = None) -> DataFrame:
    """(table_name, v, a, dist): every present ancestor a of each v in ``versions`` (table_name, v), v itself at dist 0.

    Ancestors at distance 2^k to 2^(k+1) are the jumps over 2^k of those known,
    so rows grow with the length of the wanted chains only. ``jumps`` reuses
    those of the same log.
    """
    jumps = jumps or _jumps(_cut(present_parents(snapshots)))
    known = snapshots.select("table_name", F.col("snapshot_id").alias("v"))
    start = known.join(versions.select("table_name", "v").distinct(), ["table_name", "v"], "left_semi")
    pairs = _cut(start.select("table_name", "v", F.col("v").alias("a"), F.lit(0).alias("dist")))
    for k, jump in enumerate(jumps):
        hop = pairs.join(jump.withColumnRenamed("x", "a"), ["table_name", "a"]).select(
            "table_name", "v", F.col("y").alias("a"), (F.col("dist") + 2 ** k).alias("dist"))
        pairs = _cut(pairs.unionByName(hop))
    return pairs


def _summed(values: DataFrame, jumps: list[DataFrame], columns: list[str], descendants: bool = False) -> DataFrame:
    """Each version's ``columns`` summed over itself and its ancestors, or its descendants.

    ``values`` has a row for every version. Each round adds the sums that one
    jump further on already hold, so reach doubles and rows stay as many.
    """
    source, target = ("x", "y") if descendants else ("y", "x")
    for jump in jumps:
        held = values.select("table_name", F.col("v").alias(source), *columns)
        more = (jump.join(held, ["table_name", source]).groupBy("table_name", F.col(target).alias("v"))
                .agg(*(F.sum(c).alias(f"more_{c}") for c in columns)))
        values = _cut(values.join(more, ["table_name", "v"], "left").select(
            "table_name", "v", *((F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in columns)))
    return values


# ---------------------------------------------------------------- live files
def _file_events(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    tables = snapshots.select(F.col("snapshot_id").alias("a"), "table_name")
    return files.select(F.col("snapshot_id").alias("a"), "file_path", "status").distinct().join(tables, "a")


def file_attributes(files: DataFrame) -> DataFrame:
    """One row per path: partition_key, record_count and file_size_in_bytes (equal on every row of a path)."""
    return files.groupBy("file_path").agg(
        F.first("partition_key", ignorenulls=True).alias("partition_key"),
        F.max("record_count").alias("record_count"),
        F.max("file_size_in_bytes").alias("file_size_in_bytes"),
    )


def live_files(snapshots: DataFrame, files: DataFrame, versions: DataFrame) -> DataFrame:
    """(table_name, v, file_path) for every file live in each of a few ``versions`` (table_name, v).

    For each file, the event nearest to v on v's chain decides: an add makes
    it live, a delete removes it; at the same version the add wins, since a
    version's deletes apply before its adds.
    """
    on_chain = ancestry(snapshots, versions).join(_file_events(files, snapshots), ["table_name", "a"])
    order = F.struct((-F.col("dist")).alias("near"), (F.col("status") == "added").alias("is_add"))
    last = on_chain.groupBy("table_name", "v", "file_path").agg(F.max(order).alias("last"))
    return last.where(F.col("last.is_add")).select("table_name", "v", "file_path")


def _file_changes(snapshots: DataFrame, files: DataFrame, parents: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """(table_name, v, file_path, change): 1 where a version makes a file live that was not, -1 where it removes a live one.

    A version's live files are the changes summed along its chain. Whether a
    file was live before is decided by its nearest earlier event on the chain,
    found by climbing from each event to the depth of the file's others.
    """
    depths = _summed(parents.select("table_name", "v", F.lit(1).alias("depth")), jumps, ["depth"])
    events = (_file_events(files, snapshots).groupBy("table_name", F.col("a").alias("v"), "file_path")
              .agg(F.max((F.col("status") == "added").cast("int")).alias("live")).join(depths, ["table_name", "v"]))
    events = _cut(events)
    earlier = events.select("table_name", "file_path", F.col("v").alias("above"), F.col("live").alias("was_live"), F.col("depth").alias("above_depth"))
    pairs = (events.join(earlier, ["table_name", "file_path"]).where("above_depth < depth")
             .select("table_name", "file_path", "v", "above", "was_live", "above_depth", F.col("v").alias("x"), (F.col("depth") - F.col("above_depth")).alias("left")))
    for k, jump in enumerate(jumps):
        climbs = F.col("left").bitwiseAND(1 << k) != 0
        pairs = pairs.join(jump, ["table_name", "x"], "left").withColumn("x", F.when(climbs, F.col("y")).otherwise(F.col("x"))).drop("y")
    before = (pairs.where("x = above").groupBy("table_name", "v", "file_path").agg(F.max_by("was_live", "above_depth").alias("was_live")))
    change = F.col("live") - F.coalesce("was_live", F.lit(0))
    return events.join(before, ["table_name", "v", "file_path"], "left").select("table_name", "v", "file_path", change.alias("change")).where("change <> 0")


# ---------------------------------------------------------------- reports
def snapshots_report(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """Every version with its operation, files and records added and removed, newest first."""
    per = files.groupBy("snapshot_id").agg(
        F.count_if(F.col("status") == "added").alias("added_files"),
        F.count_if(F.col("status") == "deleted").alias("deleted_files"),
        F.sum(F.when(F.col("status") == "added", F.col("record_count"))).alias("added_records"),
        F.sum(F.when(F.col("status") == "deleted", F.col("record_count"))).alias("deleted_records"),
    )
    zero = F.lit(0).cast("long")
    return (
        snapshots.join(per, "snapshot_id", "left")
        .select(
            "table_name", "snapshot_id", "parent_id", "committed_at", "operation",
            *[F.coalesce(F.col(c), zero).alias(c) for c in
              ("added_files", "deleted_files", "added_records", "deleted_records")],
            F.try_element_at("summary", F.lit("wap.id")).alias("wap_id"),
        )
        .orderBy(F.col("committed_at").desc(), F.col("snapshot_id").desc())
    )


def history_report(snapshots: DataFrame, refs: DataFrame) -> DataFrame:
    """Each time main moved, with the parent and whether the version is still an ancestor of main."""
    moves = distinct_moves(refs).where((F.col("ref_name") == MAIN) & F.col("action").isin(*HISTORY_ACTIONS))
    heads = main_heads(refs)
    chain = ancestry(snapshots, heads.select("table_name", F.col("head").alias("v"))).select(
        "table_name", F.col("a").alias("snapshot_id"), F.lit(True).alias("on_chain")).distinct()
    parents = snapshots.select("table_name", "snapshot_id", "parent_id")
    out = (
        moves.join(parents, ["table_name", "snapshot_id"], "left")
        .join(heads, "table_name", "left")
        .join(chain, ["table_name", "snapshot_id"], "left")
    )
    current = F.coalesce(F.col("on_chain"), F.lit(False)) | F.coalesce(F.col("snapshot_id") == F.col("head"), F.lit(False))
    return out.select("table_name", F.col("moved_at").alias("made_current_at"), "snapshot_id", "parent_id",
                      current.alias("is_current_ancestor"))


def current_data_files(snapshots: DataFrame, refs: DataFrame, files: DataFrame) -> DataFrame:
    """Files live in each table's current main version."""
    heads = main_heads(refs).select("table_name", F.col("head").alias("v"))
    heads = heads.join(snapshots.select("table_name", F.col("snapshot_id").alias("v")), ["table_name", "v"], "left_semi")
    live = live_files(snapshots, files, heads).select("table_name", "file_path").distinct()
    return live.join(file_attributes(files), "file_path").select(
        "table_name", "file_path", "partition_key", "record_count", "file_size_in_bytes")


def version_live_totals(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """Live files, records and bytes a reader of each version would see."""
    parents = _cut(present_parents(snapshots))
    jumps = _jumps(parents)
    columns = {"live_files": F.lit(1), "live_records": F.col("record_count"), "live_bytes": F.col("file_size_in_bytes")}
    changes = (_file_changes(snapshots, files, parents, jumps).join(file_attributes(files), "file_path")
               .groupBy("table_name", "v").agg(*(F.sum(F.col("change") * c).alias(name) for name, c in columns.items())))
    own = parents.select("table_name", "v").join(changes, ["table_name", "v"], "left").select(
        "table_name", "v", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in columns))
    return _summed(_cut(own), jumps, list(columns)).withColumnRenamed("v", "snapshot_id").select("table_name", "snapshot_id", *columns)


def staged_versions_report(snapshots: DataFrame, refs: DataFrame) -> DataFrame:
    """Versions written under an audit id that no ref of their table ever pointed at."""
    targets = refs.where(F.col("snapshot_id").isNotNull()).select("table_name", "snapshot_id").distinct()
    wap = F.try_element_at("summary", F.lit("wap.id"))
    staged = snapshots.where(F.map_contains_key("summary", "wap.id"))
    return staged.join(targets, ["table_name", "snapshot_id"], "left_anti").select(
        "table_name", "snapshot_id", wap.alias("wap_id"), "parent_id", "committed_at")


def publish_decisions(snapshots: DataFrame, refs: DataFrame, files: DataFrame) -> DataFrame:
    """fast_forward when a staged version's parent is main's head; replay when it only adds; else refuse."""
    staged = staged_versions_report(snapshots, refs)
    heads = main_heads(refs)
    deleting = files.where(F.col("status") == "deleted").select("snapshot_id").distinct() \
        .withColumn("deletes", F.lit(True))
    out = staged.join(heads, "table_name", "left").join(deleting, "snapshot_id", "left")
    decision = (
        F.when(F.col("head").isNotNull() & (F.col("parent_id") == F.col("head")), "fast_forward")
        .when(F.col("deletes").isNull(), "replay")
        .otherwise("refuse")
    )
    return out.select("table_name", "snapshot_id", "wap_id", decision.alias("decision"))


def expire_versions(snapshots: DataFrame, refs: DataFrame, files: DataFrame,
                    cutoff: dt.datetime, retain_last: int = 5) -> DataFrame:
    """Files that only expired versions use: (table_name, file_path).

    Kept: versions committed at or after the cutoff, current ref heads, and
    main's head with its nearest retain_last - 1 present ancestors. Every
    other present version expires, unpublished staged ones included.
    """
    versions = snapshots.select("table_name", F.col("snapshot_id").alias("v"), "committed_at")
    recent = versions.where(F.col("committed_at") >= F.lit(cutoff)).select("table_name", "v")
    ref_kept = ref_heads(refs).select("table_name", F.col("snapshot_id").alias("v"))
    parents = _cut(present_parents(snapshots))
    jumps = _jumps(parents)
    near = ancestry(snapshots, main_heads(refs).select("table_name", F.col("head").alias("v")), jumps).where(F.col("dist") < retain_last) \
        .select("table_name", F.col("a").alias("v"))
    kept = recent.unionByName(ref_kept).unionByName(near).distinct().withColumn("kept", F.lit(1))
    # A file is live in as many kept versions as its changes, each times the kept versions below it, add up to.
    counted = parents.select("table_name", "v").join(kept, ["table_name", "v"], "left").select(
        "table_name", "v", F.coalesce("kept", F.lit(0)).alias("kept"), F.when(F.col("kept").isNull(), 1).otherwise(0).alias("expired"))
    below = _summed(_cut(counted), jumps, ["kept", "expired"], descendants=True)
    uses = (_file_changes(snapshots, files, parents, jumps).join(below, ["table_name", "v"]).groupBy("table_name", "file_path")
            .agg(*(F.sum(F.col("change") * F.col(c)).alias(c) for c in ("kept", "expired"))))
    return uses.where("kept = 0 AND expired > 0").select("table_name", "file_path")


def downstream_refresh_plan(snapshots: DataFrame, refs: DataFrame, files: DataFrame) -> DataFrame:
    """Partitions whose rows may differ between each table's newest tag and its main version.

    A change is a version on the chain of only one of the two, so versions
    undone by a rollback count too; a version that only rewrote files does not.
    Returns table_name, partition_key, tag_name and the number of changes.
    """
    tags = _live_refs(refs).where("ref_type = 'TAG'").groupBy("table_name").agg(F.max(F.struct("moved_at", "ref_name", "snapshot_id")).alias("tag"))
    compared = (tags.join(main_heads(refs), "table_name").where("tag.snapshot_id <> head")
                .select("table_name", F.col("tag.ref_name").alias("tag_name"), F.explode(F.array("tag.snapshot_id", "head")).alias("v")))
    one_sided = ancestry(snapshots, compared).groupBy("table_name", "a").agg(F.count("*").alias("lines")).where("lines = 1")
    changes = (one_sided.join(snapshots.select("table_name", F.col("snapshot_id").alias("a"), "operation"), ["table_name", "a"])
               .where(~F.col("operation").eqNullSafe("replace")).select("table_name", F.col("a").alias("snapshot_id")))
    return (files.where(F.col("status").isin("added", "deleted")).select("snapshot_id", "partition_key").distinct().join(changes, "snapshot_id")
            .groupBy("table_name", "partition_key").agg(F.count("*").alias("changes"))
            .join(compared.select("table_name", "tag_name").distinct(), "table_name").select("table_name", "partition_key", "tag_name", "changes"))


def table_partition_profile(current_files: DataFrame) -> DataFrame:
    """Files, records and bytes per partition of each table's current main version."""
    return current_files.groupBy("table_name", "partition_key").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("record_count").alias("record_count"),
        F.sum("file_size_in_bytes").alias("total_bytes"),
    )


def small_file_candidates(current_files: DataFrame, small_bytes: int = 5 * 1024 * 1024) -> DataFrame:
    """Partitions of current main holding at least two files smaller than ``small_bytes``."""
    small = current_files.where(F.col("file_size_in_bytes") < small_bytes)
    return small.groupBy("table_name", "partition_key").agg(
        F.count(F.lit(1)).alias("small_files"),
        F.sum("file_size_in_bytes").alias("small_bytes"),
        F.sum("record_count").alias("small_records"),
    ).where(F.col("small_files") >= 2)
