"""Web-archive revisit records resolved to the responses they stand for.

A crawler that is told "not modified" stores a revisit record without a body.
The page it saw is that of the latest earlier full response for the same
address, provided the validators of both agree; the revisit's headers then
update those of the response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.texts import stored

# Headers that describe the stored body or one connection; a not-modified answer may not change them.
KEPT_HEADERS = ["connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type", "keep-alive",
                "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """An address without scheme, fragment, leading ``www.``, default port and trailing slash; host in lower case."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^(?i)https?://", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), ":(80|443)$", ""), "^www\\.", "")
    return F.when(url.isNotNull(), F.concat(host, F.regexp_replace(F.regexp_extract(bare, "^[^/?]*(.*)$", 1), "/$", "")))


def header_map(block: Column) -> Column:
    """A header block as a map with lower-case names; of repeated names the last counts, lines without a colon are skipped."""
    lines = F.filter(F.split(F.coalesce(block, F.lit("")), "\r?\n"), lambda line: line.rlike("^[^:\\s]+:"))
    pairs = F.transform(lines, lambda line: F.struct(
        F.lower(F.regexp_extract(line, "^[^:]+", 0)).alias("name"), F.trim(F.regexp_replace(line, "^[^:]+:", "")).alias("value")))
    names = F.array_distinct(F.transform(pairs, lambda p: p["name"]))
    last = lambda name: F.element_at(F.filter(pairs, lambda p: p["name"] == name), -1)["value"]
    return F.map_from_arrays(names, F.transform(names, last))


def _agreement(revisit: Column, response: Column) -> Column:
    """Whether validators agree: entity tags decide where both have one, else modification times."""
    tag = lambda headers: F.regexp_replace(headers["etag"], "^W/", "")
    changed = lambda headers: headers["last-modified"]
    return F.coalesce(tag(revisit) == tag(response), changed(revisit) == changed(response))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each revisit record with the response it resolves to.

    ``records`` needs record_id, type (``response`` or ``revisit``), url,
    fetched_at, status and headers (a header block); bodies are not read. Only
    responses with status 200 are full. At equal times a response comes first,
    then the smaller record_id.

    Returns record_id, url_key, fetched_at, response_id, outcome and headers.
    The outcome is ``resolved``; ``mismatch`` where the validators differ;
    ``unchecked`` where no validator is on both sides; or ``missing`` without an
    earlier response, a url or a time. Only resolved rows have a response_id and
    merged headers; the others keep their own headers.

    Records are sorted over all tasks by address and time. Each task carries
    the last response forward within its rows, and one row for each task and
    address at its end tells later tasks, so an address with a third of all
    records is spread like any other.
    """
    revisit = F.col("type") == "revisit"
    full = (F.col("type") == "response") & (F.col("status") == 200) & F.col("fetched_at").isNotNull()
    rows = records.where(revisit | full).select(
        "record_id", "fetched_at", canonical_url(F.col("url")).alias("url_key"), revisit.cast("int").alias("later"), header_map(F.col("headers")).alias("headers"))
    order = ["fetched_at", "later", "record_id"]
    ranged = stored(rows.repartitionByRange("url_key", *order).withColumn("task", F.spark_partition_id()), "revisits")
    response = F.when(F.col("later") == 0, F.struct("record_id", "headers"))
    within = Window.partitionBy("task", "url_key").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    across = Window.partitionBy("url_key").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ends = (ranged.groupBy("url_key", "task").agg(F.max_by(response, F.when(F.col("later") == 0, F.struct(*order))).alias("end"))
            .select("url_key", "task", F.last("end", ignorenulls=True).over(across).alias("before")).where("before is not null"))
    found = (ranged.withColumn("own", F.last(response, ignorenulls=True).over(within)).where("later = 1")
             .join(ends, ["url_key", "task"], "left")
             .withColumn("response", F.when(F.col("fetched_at").isNotNull() & F.col("url_key").isNotNull(), F.coalesce("own", "before"))))
    agree = _agreement(F.col("headers"), F.col("response.headers"))
    outcome = F.when(F.col("response").isNull(), "missing").when(agree, "resolved").when(~agree, "mismatch").otherwise("unchecked")
    new = F.map_filter("headers", lambda name, _: ~name.isin(KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("response.headers", lambda name, _: ~F.map_contains_key(new, name)), new)
    return found.withColumn("outcome", outcome).select(
        "record_id", "url_key", "fetched_at", F.when(F.col("outcome") == "resolved", F.col("response.record_id")).alias("response_id"),
        "outcome", F.when(F.col("outcome") == "resolved", merged).otherwise(F.col("headers")).alias("headers"))


def with_bodies(resolved: DataFrame, records: DataFrame, body: str = "body") -> DataFrame:
    """Resolved revisits with the body of their response; null where there is none."""
    bodies = records.select(F.col("record_id").alias("response_id"), F.col(body).alias("body"))
    return resolved.join(bodies, "response_id", "left")
