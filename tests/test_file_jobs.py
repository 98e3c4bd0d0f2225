"""Jobs with open file names and random ids: what must hold for any of them."""

import os
import uuid

from pyspark.sql import functions as F

from tidepool.plans import trips, user_events


def test_new_event_ids_are_distinct_and_rows_stay(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    events, before = user_events.assign_event_ids(spark, base), spark.read.parquet(f"{base}/user_events.parquet")
    ids = [r.new_id for r in events.select("new_id").collect()]
    assert len(set(ids)) == len(ids) == before.count() and all(str(uuid.UUID(i)) == i for i in ids)
    assert events.select(before.columns).exceptAll(before).count() == 0


def test_written_and_compacted_files_hold_every_trip(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    total = trips.trips(spark, base).count()
    for job, most in ((trips.sized_trip_write, 5 * trips.MiB), (trips.compact_small_trip_files, 50 * trips.MiB)):
        files = job(spark, base)
        found = files.agg(F.sum("record_count"), F.max("file_size_in_bytes"), F.count("*")).first()
        assert found[0] == total and found[1] <= 1.25 * most and found[2] == 1
