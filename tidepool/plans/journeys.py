"""Jobs that follow users over time: visits, purchases, returns and what they look at next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.clicks import click_time
from tidepool.operators.ranking import top_per_group, with_sessions
from tidepool.plans.clicks import CLICK_TIME_SQL, CLICKS_SQL, DEDUPE_CLICKS_SQL, accepted_clicks, dedupe_clicks
from tidepool.session import new_work_dir

SESSION_GAP = 1800  # seconds of silence that end a visit
TOP_ITEMS = 10


def timed_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted clicks of known users with a real click time in ``at``."""
    return accepted_clicks(spark, base_dir, ()).withColumn("at", click_time(F.col("timestamp"))).where(
        F.col("user_id").isNotNull() & F.col("at").isNotNull())


def click_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits of each user: clicks with at most half an hour of silence between them."""
    clicks = dedupe_clicks(spark, base_dir).select("user_id", "event", "url", F.unix_seconds(click_time(F.col("timestamp"))).alias("at"))
    work = new_work_dir(spark, "visit-clicks")
    clicks.where(F.col("user_id").isNotNull() & F.col("at").isNotNull()).write.parquet(work)
    visits = with_sessions(spark.read.parquet(work), "user_id", "at", SESSION_GAP, "start")
    return visits.groupBy("user_id", F.timestamp_seconds("start").alias("session_start")).agg(
        F.timestamp_seconds(F.max("at")).alias("session_end"), F.count("*").alias("clicks"), F.count_distinct("url").alias("items"),
        F.count_if(F.col("event") == "purchase").alias("purchases"))


def popular_items_per_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten items of each site that most different users viewed; a crawler counts as one viewer."""
    views = accepted_clicks(spark, base_dir, ()).where((F.col("event") == "view_item") & F.col("url").isNotNull() & F.col("user_id").isNotNull())
    viewers = views.groupBy("site_id", "url", "user_id").agg(F.count("*").alias("views"))
    items = viewers.groupBy("site_id", "url").agg(F.count("*").alias("viewers"), F.sum("views").alias("views"))
    return top_per_group(items, ["site_id"], [F.desc("viewers"), F.asc("url")], TOP_ITEMS, "item_rank").select(
        "site_id", "item_rank", "url", "viewers", "views")


def site_purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site: how many users' visits to an item went from view to cart to purchase, in that order.

    Repeats within a second are dropped first, so even a crawler's visit to
    one item is a bounded number of rows.
    """
    journey = ["site_id", "user_id", "url"]
    steps = timed_clicks(spark, base_dir).where(F.col("url").isNotNull() & F.col("event").isin("view_item", "add_to_cart", "purchase"))
    steps = steps.select(*journey, "event", "at").distinct()
    at = {event: F.when(F.col("event") == event, F.col("at")) for event in ("view_item", "add_to_cart", "purchase")}
    seen = steps.withColumn("viewed_at", F.min(at["view_item"]).over(Window.partitionBy(*journey))).where("viewed_at IS NOT NULL")
    ends = seen.groupBy(*journey).agg(
        F.min(F.when(F.col("at") >= F.col("viewed_at"), at["add_to_cart"])).alias("carted_at"), F.max(at["purchase"]).alias("purchased_at"))
    sites = ends.groupBy("site_id").agg(F.count("*").alias("viewed"), F.count("carted_at").alias("carted"),
                                        F.count_if(F.col("purchased_at") >= F.col("carted_at")).alias("purchased"))
    return sites.select("*", (F.col("carted") / F.col("viewed")).alias("cart_rate"), (F.col("purchased") / F.col("viewed")).alias("purchase_rate"))


def returning_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """For the users who first came on a day: how many came back on each later day."""
    days = timed_clicks(spark, base_dir).select("user_id", F.to_date("at").alias("day")).distinct()
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = first.groupBy("first_day", F.date_diff("day", "first_day").alias("day_number")).agg(F.count("*").alias("users"))
    newcomers = F.max(F.when(F.col("day_number") == 0, F.col("users"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("share", F.col("users") / newcomers)


def next_item_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each item of a site, the ten items that most different users viewed right after it."""
    views = timed_clicks(spark, base_dir).where((F.col("event") == "view_item") & F.col("url").isNotNull())
    line = Window.partitionBy("site_id", "user_id").orderBy("at", "url")
    steps = views.select("site_id", "user_id", "url", "at").distinct().withColumn("next_url", F.lead("url").over(line)).where("next_url <> url")
    counts = steps.select("site_id", "user_id", "url", "next_url").distinct().groupBy("site_id", "url", "next_url").agg(F.count("*").alias("users"))
    return top_per_group(counts, ["site_id", "url"], [F.desc("users"), F.asc("next_url")], TOP_ITEMS, "next_rank").select(
        "site_id", "url", "next_rank", "next_url", "users")


# ---------------------------------------------------------------- reference SQL (DuckDB)
_TIMED = f"{CLICKS_SQL}, timed AS (SELECT *, {CLICK_TIME_SQL} AS clicked_at FROM clicks WHERE user_id IS NOT NULL AND {CLICK_TIME_SQL} IS NOT NULL)"
CLICK_SESSIONS_SQL = f"""
    WITH firsts AS (SELECT user_id, event, url, {CLICK_TIME_SQL} AS clicked_at FROM ({DEDUPE_CLICKS_SQL})),
    gaps AS (SELECT *, CASE WHEN clicked_at - lag(clicked_at) OVER u <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
             FROM firsts WHERE user_id IS NOT NULL AND clicked_at IS NOT NULL WINDOW u AS (PARTITION BY user_id ORDER BY clicked_at)),
    visits AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY clicked_at) AS visit FROM gaps)
    SELECT user_id, CAST(min(clicked_at) AS TIMESTAMPTZ) AS session_start, CAST(max(clicked_at) AS TIMESTAMPTZ) AS session_end, count(*) AS clicks,
           count(DISTINCT url) AS items, count(*) FILTER (WHERE event = 'purchase') AS purchases
    FROM visits GROUP BY user_id, visit"""
POPULAR_ITEMS_PER_SITE_SQL = f"""{CLICKS_SQL}
    SELECT site_id, item_rank, url, viewers, views FROM (
        SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY viewers DESC, url) AS item_rank FROM (
            SELECT site_id, url, count(DISTINCT user_id) AS viewers, count(*) AS views FROM clicks
            WHERE event = 'view_item' AND url IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2))
    WHERE item_rank <= 10"""
SITE_PURCHASE_FUNNEL_SQL = f"""{_TIMED},
    viewed AS (SELECT site_id, user_id, url, min(clicked_at) AS seen FROM timed WHERE event = 'view_item' AND url IS NOT NULL GROUP BY ALL),
    carted AS (SELECT v.site_id, v.user_id, v.url, min(t.clicked_at) AS added FROM viewed v JOIN timed t
               ON t.site_id IS NOT DISTINCT FROM v.site_id AND t.user_id = v.user_id AND t.url = v.url AND t.event = 'add_to_cart' AND t.clicked_at >= seen GROUP BY ALL),
    bought AS (SELECT DISTINCT c.site_id, c.user_id, c.url FROM carted c JOIN timed t
               ON t.site_id IS NOT DISTINCT FROM c.site_id AND t.user_id = c.user_id AND t.url = c.url AND t.event = 'purchase' AND t.clicked_at >= added)
    SELECT site_id, viewed, coalesce(carted, 0) AS carted, coalesce(purchased, 0) AS purchased,
           coalesce(carted, 0) / viewed AS cart_rate, coalesce(purchased, 0) / viewed AS purchase_rate
    FROM (SELECT site_id, count(*) AS viewed, (SELECT count(*) FROM carted c WHERE c.site_id IS NOT DISTINCT FROM v.site_id) AS carted,
                 (SELECT count(*) FROM bought b WHERE b.site_id IS NOT DISTINCT FROM v.site_id) AS purchased FROM viewed v GROUP BY site_id)"""
RETURNING_USERS_SQL = f"""{_TIMED},
    days AS (SELECT DISTINCT user_id, CAST(clicked_at AS DATE) AS day FROM timed),
    firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY 1)
    SELECT first_day, day - first_day AS day_number, count(*) AS users,
           count(*) / (SELECT count(*) FROM firsts g WHERE g.first_day = f.first_day) AS share
    FROM days JOIN firsts f USING (user_id) GROUP BY 1, 2"""
NEXT_ITEM_SUGGESTIONS_SQL = f"""{_TIMED},
    views AS (SELECT DISTINCT site_id, user_id, url, clicked_at FROM timed WHERE event = 'view_item' AND url IS NOT NULL),
    steps AS (SELECT *, lead(url) OVER (PARTITION BY site_id, user_id ORDER BY clicked_at, url) AS next_url FROM views),
    counts AS (SELECT site_id, url, next_url, count(DISTINCT user_id) AS users FROM steps WHERE next_url <> url GROUP BY ALL)
    SELECT site_id, url, next_rank, next_url, users FROM (
        SELECT *, row_number() OVER (PARTITION BY site_id, url ORDER BY users DESC, next_url) AS next_rank FROM counts)
    WHERE next_rank <= 10"""
