"""Physical plan checks: one parse per message, pushed filters, pruned columns, bounded broadcasts."""

import os

from pyspark.sql import functions as F

from tidepool.functions.clicks import decode_clicks
from tidepool.operators.stats import histogram, value_bounds, with_zscore
from tidepool.plans import user_events
from tidepool.sources.messages import read_messages


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_message_is_parsed_once(spark, data_dir):
    msgs = read_messages(spark, os.path.join(data_dir, "sf0.001", "click_messages.parquet"))
    plan = plan_of(decode_clicks(msgs).where(F.col("event") == "view_item"))
    assert plan.count("from_json(") == 1, plan
    assert plan.count("jsonObjectKeys(") == 1, plan


def test_equality_scan_pushes_filter_and_prunes_columns(spark, data_dir):
    df = user_events.user_events_user_scan(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(df)
    assert "EqualTo(userid,1)" in plan
    assert "ReadSchema: struct<event_id:string,userid:int,command:string>" in plan


def test_statistics_broadcast_only_one_row(spark, data_dir):
    trips = spark.read.parquet(os.path.join(data_dir, "sf0.001", "trips.parquet"))
    for df in (with_zscore(trips, "fare_amount", "z"), histogram(trips, "fare_amount", 10)):
        plan = plan_of(df)
        assert "SortMergeJoin" not in plan
        assert "BroadcastExchange" in plan or "BroadcastNestedLoopJoin" in plan


def test_bounds_of_text_sort_no_rows(spark, data_dir):
    trips = spark.read.parquet(os.path.join(data_dir, "sf0.001", "trips.parquet"))
    steps = [line for line in plan_of(value_bounds(trips, "VendorID", trips.columns[1:])).splitlines() if "Aggregate" in line or "Sort" in line]
    assert "HashAggregate" in steps[-1] and "HashAggregate" in steps[-2] and "store_and_fwd_flag" in steps[-1], steps
