"""Taxi trip jobs: loads, schema and layout evolution, row changes, statistics, maintenance."""

from __future__ import annotations

import datetime as dt
import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.numeric import float_ratio, safe_ratio
from tidepool.lake.table import TARGET_FILE_SIZE, LakeTable, PartitionField
from tidepool.lake.upkeep import row_changes
from tidepool.operators.ranking import value_quantiles
from tidepool.operators.stats import (column_profile, finite, histogram, moments, stddev_band_filter,
                                      value_bounds, with_zscore, zscore_outlier_filter)
from tidepool.plans.reference_sql import column_profile_sql, histogram_sql
from tidepool.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from tidepool.session import new_work_dir
from tidepool.sources.tables import read_table

PICKUP = "tpep_pickup_datetime"
DAY_LAYOUT = [PartitionField(PICKUP, "day")]
HOUR_LAYOUT = [PartitionField(PICKUP, "hour")]
LOADED_TAG = "loaded"
log = logging.getLogger("tidepool.trips")
MiB = 1024 * 1024
UTC = dt.timezone.utc


def trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trips").select(*TRIP_COLUMNS)


def _utc(y: int, m: int, d: int) -> dt.datetime:
    return dt.datetime(y, m, d, tzinfo=UTC)


# ---------------------------------------------------------------- loads
def pickup_months(df: DataFrame) -> list[str]:
    """The distinct UTC pickup months (yyyy-MM), oldest first; a handful of rows."""
    month = F.date_format(PICKUP, "yyyy-MM").alias("m")
    return [r.m for r in df.select(month).where(F.col("m").isNotNull()).distinct().orderBy("m").collect()]


def load_monthly(table: LakeTable, df: DataFrame) -> list[tuple[str | None, int]]:
    """Append one version per UTC pickup month, oldest first, matching columns by name.

    On a day-partitioned table every file belongs to one day, hence one
    month, so the rows are written in a single Spark job and the monthly
    versions are commits of that job's files. Otherwise each month is a
    separate write. Rows without a pickup time form a last batch.
    """
    key = table.partition_key(PICKUP, "day") if (table.schema.column(PICKUP).id, "day") in table.spec.fields else None
    if key is None:
        month = F.date_format(PICKUP, "yyyy-MM")
        versions = [(m, table.append(df.where(month == m))) for m in pickup_months(df)]
        if df.where(F.col(PICKUP).isNull()).limit(1).count():
            versions.append((None, table.append(df.where(F.col(PICKUP).isNull()))))
        return versions
    by_month: dict[str | None, list[dict]] = {}
    for f in table.write_files(df):
        day = (f["partition"] or {}).get(key)
        by_month.setdefault(day[:7] if day else None, []).append(f)
    order = sorted(m for m in by_month if m is not None) + ([None] if None in by_month else [])
    return [(m, table.commit_files(by_month[m])) for m in order]


def day_partitioned_load(spark: SparkSession, base_dir: str, root: str | None = None) -> tuple[LakeTable, list]:
    """Create (if missing) the day-partitioned trips table, empty it and load it month by month."""
    root = root or f"{new_work_dir(spark, 'nyc')}/taxis"
    table = LakeTable.create(spark, root, TRIP_SCHEMA, DAY_LAYOUT)
    table.truncate()
    versions = load_monthly(table, trips(spark, base_dir))
    table.create_tag(LOADED_TAG, table.head())
    return table, versions


def taxi_day_partitioned_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips loaded by name into a table laid out by pickup day, read back."""
    table, _ = day_partitioned_load(spark, base_dir)
    return table.read()


def taxi_load_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per monthly append: month, sequence, operation, rows added and running total."""
    table, versions = day_partitioned_load(spark, base_dir)
    rows, total = [], 0
    for seq, (month, version) in enumerate(versions, start=1):
        snap = table.snapshots[version]
        added = sum(f["record_count"] for f in snap["added"])
        total += added
        rows.append((month, seq, snap["action"], added, total))
    return spark.createDataFrame(
        rows, "batch_month string, version_seq int, operation string, added_records bigint, total_records bigint")


def trips_pickup_range_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips picked up from 2024-03-20 on, reading only day partitions that can match."""
    table, _ = day_partitioned_load(spark, base_dir)
    return table.scan([(PICKUP, ">=", _utc(2024, 3, 20))],
                      columns=["VendorID", PICKUP, "trip_distance", "fare_amount", "tip_amount"])


def trips_partition_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pickup-day partition: rows, files, NULL passenger counts and value bounds."""
    table, _ = day_partitioned_load(spark, base_dir)
    rows = table.read_with_file()
    fare = finite(F.col("fare_amount"))
    return rows.groupBy(F.to_date(PICKUP).alias("pickup_day")).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("_file").alias("file_count"),
        F.count_if(F.col("passenger_count").isNull()).alias("null_passenger_count"),
        F.min(fare).alias("min_fare"),
        F.max(fare).alias("max_fare"),
        F.min(PICKUP).alias("min_pickup"),
        F.max(PICKUP).alias("max_pickup"),
    )


def delete_whole_day_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete pickups before 2024-03-08 from the day-partitioned table by dropping whole partitions.

    The bound falls on a day boundary, so the partition values alone decide
    every file: no data file is read or rewritten.
    """
    table, _ = day_partitioned_load(spark, base_dir)
    table.delete_bounds([(PICKUP, "<", _utc(2024, 3, 8))])
    return table.read()


def trips_file_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per live data file of the day-partitioned table: rows, bytes, and fare and pickup nulls and bounds.

    The statistics come from one aggregate over the files' rows keyed by
    file; sizes and row counts from the table's file list.
    """
    table, _ = day_partitioned_load(spark, base_dir)
    fare = finite(F.col("fare_amount"))
    stats = table.read_with_file().groupBy(F.col("_file").alias("file_path")).agg(
        F.count_if(F.col("fare_amount").isNull()).alias("null_fare_count"),
        F.min(fare).alias("min_fare"), F.max(fare).alias("max_fare"),
        F.min(PICKUP).alias("min_pickup"), F.max(PICKUP).alias("max_pickup"),
    )
    key = table.partition_key(PICKUP, "day")
    listing = table.files_report().select(
        "file_path", F.to_date(F.element_at("partition", key)).alias("pickup_day"),
        "record_count", "file_size_in_bytes")
    return listing.join(stats, "file_path", "left")


def route_trip_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pickup and dropoff zone: trips, the median and 95th percentile of their seconds, and the median fare."""
    route = ["PULocationID", "DOLocationID"]
    took = F.floor((F.unix_micros("tpep_dropoff_datetime") - F.unix_micros(PICKUP)) / 1_000_000)
    ridden = trips(spark, base_dir).where(F.col("tpep_dropoff_datetime") > F.col(PICKUP)).select(*route, took.alias("seconds"), "fare_amount")
    times = value_quantiles(ridden, route, "seconds", {"median_seconds": 50, "p95_seconds": 95})
    fares = value_quantiles(ridden, route, "fare_amount", {"median_fare": 50})
    counts = ridden.groupBy(*route).agg(F.count("*").alias("trips"))
    return counts.join(times, route).join(fares, route, "left").select(*route, "trips", "median_seconds", "p95_seconds", "median_fare")


def trips_files_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per live data file and column of the day-partitioned table: NULLs and exact bounds as text, from one pass over the rows."""
    table, _ = day_partitioned_load(spark, base_dir)
    facts = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}.nulls").alias("null_count"),
                      F.col(f"{c}.low").cast("string").alias("lower_bound"), F.col(f"{c}.high").cast("string").alias("upper_bound"))
             for c in TRIP_SCHEMA.names]
    files = value_bounds(table.read_with_file(), "_file", TRIP_SCHEMA.names)
    return files.select("*", F.inline(F.array(*facts))).select(
        F.col("_file").alias("file_path"), "column_name", F.to_date(f"{PICKUP}.low").alias("pickup_day"), F.lit("PARQUET").alias("file_format"),
        "record_count", "null_count", "lower_bound", "upper_bound")


# ---------------------------------------------------------------- schema evolution and changes
def fare_cleanup(table: LakeTable) -> dict:
    """Evolve the schema, set fare per distance unit and delete long, pricey or ratio-less trips.

    Each schema change is a version with the same files; the update and
    each delete are one version each. Returns the version ids and row counts.
    """
    before = table.read().count()
    table.rename_column("fare_amount", "fare")
    table.rename_column("trip_distance", "distance")
    table.comment_column("distance", "The elapsed trip distance in miles reported by the taximeter.")
    table.widen_column("distance", T.DoubleType())
    table.move_column("distance", after="fare")
    table.add_column("fare_per_distance_unit", T.FloatType(), after="distance")
    updated = table.update({"fare_per_distance_unit": float_ratio(F.col("fare"), F.col("distance"))})
    ratio = F.col("fare_per_distance_unit")
    table.delete_where((ratio > 4.0) | (F.col("distance") > 2.0))
    table.delete_where(ratio.isNull())
    after = table.read().count()
    log.info("fare cleanup of %s: %d rows before, %d after", table.root, before, after)
    return {"updated_version": updated, "rows_before": before, "rows_after": after}


def cleaned_table(spark: SparkSession, base_dir: str) -> tuple[LakeTable, dict]:
    table, _ = day_partitioned_load(spark, base_dir)
    return table, fare_cleanup(table)


def taxi_fare_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows left after the schema changes, the fare-per-distance update and both deletes."""
    table, _ = cleaned_table(spark, base_dir)
    return table.read()


def read_trips_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time travel to the version written by the fare update, before the deletes."""
    table, report = cleaned_table(spark, base_dir)
    return table.read(version=report["updated_version"])


def taxi_rollback_first_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roll main back to the first version holding the loaded trips; read it under the current schema."""
    table, _ = cleaned_table(spark, base_dir)
    table.rollback(table.refs[LOADED_TAG])
    return table.read()


def taxi_cleanup_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trips table's versions through the fare cleanup, newest first, with files added and removed."""
    table, _ = cleaned_table(spark, base_dir)
    return table.snapshots_report().select(
        "snapshot_id", "parent_id", "committed_at", "operation", "added_files", "deleted_files",
        F.element_at("summary", "added-records").cast("long").alias("added_records"))


def trips_cleanup_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that the fare cleanup's deletes removed, with the delete that did it, for downstream copies to follow."""
    table, report = cleaned_table(spark, base_dir)
    return row_changes(table, report["updated_version"])


def describe_trips_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of the cleaned-up trips table: position, type and comment."""
    table, _ = cleaned_table(spark, base_dir)
    return table.describe()


def _plain_table(spark: SparkSession, label: str, schema=TRIP_SCHEMA, layout=(), properties=None) -> LakeTable:
    return LakeTable.create(spark, f"{new_work_dir(spark, label)}/taxis", schema, layout, properties)


def delete_long_or_pricey_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete trips with fare per mile over 4 or distance over 2 miles; unknown tests keep the row."""
    table = _plain_table(spark, "trips-delete")
    table.append(trips(spark, base_dir))
    ratio = safe_ratio(F.col("fare_amount"), F.col("trip_distance"))
    table.delete_where((ratio > 4.0) | (F.col("trip_distance") > 2.0))
    return table.read()


def fare_per_distance_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add a FLOAT fare_per_distance_unit and set it on every trip in one version."""
    table = _plain_table(spark, "trips-update")
    table.append(trips(spark, base_dir))
    table.add_column("fare_per_distance_unit", T.FloatType())
    table.update({"fare_per_distance_unit": float_ratio(F.col("fare_amount"), F.col("trip_distance"))})
    return table.read()


def pickup_slices(df: DataFrame) -> list[DataFrame]:
    """Trips split by UTC pickup: before 2024-03-11, before 2024-03-21, the rest (NULL pickups last)."""
    p = F.col(PICKUP)
    first, second = F.lit(_utc(2024, 3, 11)), F.lit(_utc(2024, 3, 21))
    return [df.where(p < first), df.where((p >= first) & (p < second)), df.where(~(p < second) | p.isNull())]


def trips_insert_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three slices with unrelated column names, concatenated and inserted by position."""
    slices = [s.toDF(*[f"c{i + 1}" for i in range(len(TRIP_COLUMNS))]) for s in pickup_slices(trips(spark, base_dir))]
    combined = slices[0].union(slices[1]).union(slices[2])
    table = _plain_table(spark, "trips-insert")
    table.insert_by_position(combined)
    return table.read()


def renamed_columns_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows written before and after renames read as one table; the reused name never sees old values."""
    df = trips(spark, base_dir)
    cut = F.col(PICKUP) < F.lit(_utc(2024, 3, 16))
    table = _plain_table(spark, "trips-rename")
    table.append(df.where(cut))
    table.rename_column("fare_amount", "fare")
    table.rename_column("trip_distance", "distance")
    table.add_column("fare_amount", T.DoubleType())
    later = df.where(~cut | F.col(PICKUP).isNull()).select(
        *[F.col(c) for c in TRIP_COLUMNS if c not in ("fare_amount", "trip_distance")],
        F.col("fare_amount").alias("fare"), F.col("trip_distance").alias("distance"),
        F.col("total_amount").alias("fare_amount"))
    table.append(later)
    return table.read()


def widened_added_columns_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows written before and after widening two types and adding a column, read as one table."""
    df = trips(spark, base_dir)
    narrow = T.StructType([
        T.StructField(f.name, {"passenger_count": T.FloatType(), "PULocationID": T.IntegerType()}.get(f.name, f.dataType))
        for f in TRIP_SCHEMA.fields
    ])
    cut = F.col(PICKUP) < F.lit(_utc(2024, 3, 16))
    table = _plain_table(spark, "trips-widen", narrow)
    table.append(df.where(cut))
    table.widen_column("passenger_count", T.DoubleType())
    table.widen_column("PULocationID", T.LongType())
    table.add_column("fare_per_distance_unit", T.FloatType(), after="trip_distance")
    later = df.where(~cut | F.col(PICKUP).isNull()).withColumn(
        "fare_per_distance_unit", float_ratio(F.col("fare_amount"), F.col("trip_distance")))
    table.append(later)
    return table.read()


def vendor_partition_added(spark: SparkSession, base_dir: str) -> DataFrame:
    """VendorID partitions new writes only; read vendor 2 across both layouts."""
    df = trips(spark, base_dir)
    cut = F.col(PICKUP) < F.lit(_utc(2024, 3, 16))
    table = _plain_table(spark, "trips-vendor")
    table.append(df.where(cut))
    table.set_partitioning([PartitionField("VendorID")])
    table.append(df.where(~cut | F.col(PICKUP).isNull()))
    return table.scan([("VendorID", "=", 2)])


def taxi_layout_evolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day layout, then hour layout for new writes, then old files rewritten; hourly partition report."""
    df = trips(spark, base_dir)
    cut = F.col(PICKUP) < F.lit(_utc(2024, 3, 16))
    table = _plain_table(spark, "trips-layout", layout=DAY_LAYOUT)
    table.append(df.where(cut))
    table.set_partitioning(HOUR_LAYOUT)
    table.append(df.where(~cut | F.col(PICKUP).isNull()))
    old = [f for f in table.live_files(table.head()) if f["spec_id"] != table.spec.spec_id]
    table.rewrite(old)
    for r in table.snapshots_report().select("snapshot_id", "committed_at", "operation").collect():
        log.info("version %s at %s: %s", r.snapshot_id, r.committed_at, r.operation)
    key = table.partition_key(PICKUP, "hour")
    report = table.partitions_report()
    return report.select(
        F.to_timestamp(F.element_at("partition", key), "yyyy-MM-dd-HH").alias("partition_hour"),
        "layout", "record_count", "file_count")


# ---------------------------------------------------------------- file sizing and maintenance
def _files_of(table: LakeTable) -> DataFrame:
    return table.files_report().select("file_path", "record_count", "file_size_in_bytes")


def sized_write(table: LakeTable, df: DataFrame, target: int, by: str = "name") -> int:
    """Write with a per-table target file size, then unset the setting."""
    table.set_property(TARGET_FILE_SIZE, str(target))
    version = table.append(df, by=by)
    table.unset_property(TARGET_FILE_SIZE)
    return version


def sized_trip_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips written with a 5 MiB target file size; one row per file written."""
    table = _plain_table(spark, "trips-sized")
    sized_write(table, trips(spark, base_dir), 5 * MiB)
    return _files_of(table)


def compact_small_trip_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips written as ~1,000-row files, compacted toward 50 MiB as one replace version."""
    table = _plain_table(spark, "trips-compact")
    df = trips(spark, base_dir)
    table.append(df.repartition(max(1, math.ceil(df.count() / 1000))))
    table.compact(50 * MiB)
    return _files_of(table)


def taxi_file_maintenance(spark: SparkSession, base_dir: str) -> DataFrame:
    """5 MiB writes of three slices, compaction toward 50 MiB, then expiry keeping the last version."""
    slices = pickup_slices(trips(spark, base_dir))
    combined = slices[0].union(slices[1]).union(slices[2])
    table = _plain_table(spark, "trips-maintenance")
    sized_write(table, combined, 5 * MiB, by="position")
    before = (len(table.live_files(table.head())), len(table.snapshots))
    table.compact(50 * MiB)
    cutoff = table.snapshots[table.head()]["committed_at"]
    report = table.expire(older_than=cutoff, retain_last=1)
    log.info("maintenance of %s: %d files and %d versions before, %d files and %d versions after; "
             "%d versions expired, %d files deleted", table.root, before[0], before[1],
             len(table.live_files(table.head())), len(table.snapshots), report["expired_versions"],
             report["deleted_files"])
    return _files_of(table)


# ---------------------------------------------------------------- statistics on the input
def trips_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return trips(spark, base_dir).agg(F.count(F.lit(1)).alias("cnt"))


def trips_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return column_profile(trips(spark, base_dir))


def fare_stddev_pop(spark: SparkSession, base_dir: str) -> DataFrame:
    m = moments(trips(spark, base_dir), "fare_amount")
    return m.select("n", F.col("mean").alias("fare_mean"), F.col("stddev").alias("fare_stddev"))


def fare_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_zscore(trips(spark, base_dir), "fare_amount", "fare_zscore")


def tip_stddev_band_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return stddev_band_filter(trips(spark, base_dir), "tip_amount")


def fare_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return histogram(trips(spark, base_dir), "fare_amount", 10)


def recent_fare_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips from 2024-03-20 on (day partitions pruned), fare outliers and non-positive fares dropped."""
    table, _ = day_partitioned_load(spark, base_dir)
    recent = table.scan([(PICKUP, ">=", _utc(2024, 3, 20))])
    return zscore_outlier_filter(recent, "fare_amount")


def fare_outlier_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-bin histogram of recent fares after the z-score and positivity filters."""
    return histogram(recent_fare_filtered(spark, base_dir), "fare_amount", 10)


def tip_band_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tips of the fare-filtered recent trips in 22 bins, then those inside (0, 3 sd) in 50 bins."""
    kept = recent_fare_filtered(spark, base_dir).select("tip_amount").persist()
    all_tips = histogram(kept, "tip_amount", 22).withColumn("hist", F.lit("all"))
    band = histogram(stddev_band_filter(kept, "tip_amount"), "tip_amount", 50).withColumn("hist", F.lit("band"))
    return all_tips.unionByName(band).select("hist", "bin", "lower", "upper", "row_count")


def trips_vendor_day_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily trips, revenue, tips and refunds per vendor."""
    df = trips(spark, base_dir)
    return df.groupBy("VendorID", F.to_date(PICKUP).alias("pickup_day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(finite(F.col("total_amount"))).alias("revenue"),
        F.sum(finite(F.col("tip_amount"))).alias("tips"),
        F.count_if(F.col("total_amount") < 0).alias("refunds"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
_COLS = ", ".join(TRIP_COLUMNS)
_RATIO = "CASE WHEN trip_distance = 0 THEN NULL ELSE fare_amount / trip_distance END"
_CLEANED_COLS = ("VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, RatecodeID, "
                 "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount AS fare, "
                 "trip_distance AS distance, {fpdu} AS fare_per_distance_unit, extra, mta_tax, tip_amount, "
                 "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee")
_RECENT = "SELECT * FROM trips WHERE tpep_pickup_datetime >= TIMESTAMPTZ '2024-03-20 00:00:00+00'"
_FARE_KEPT = f"""
    SELECT r.* FROM ({_RECENT}) r,
      (SELECT avg(fare_amount) FILTER (WHERE NOT isnan(fare_amount)) AS m,
              stddev_pop(fare_amount) FILTER (WHERE NOT isnan(fare_amount)) AS sd FROM ({_RECENT})) s
    WHERE abs((r.fare_amount - s.m) / nullif(s.sd, 0)) < 3 AND r.fare_amount > 0"""
_TIP_BAND = f"""
    SELECT k.* FROM ({_FARE_KEPT}) k,
      (SELECT stddev_pop(tip_amount) FILTER (WHERE NOT isnan(tip_amount)) AS sd FROM ({_FARE_KEPT})) s
    WHERE k.tip_amount > 0 AND k.tip_amount < 3 * s.sd"""

TRIPS_COUNT_SQL = "SELECT count(*) AS cnt FROM trips"
TRIPS_COLUMN_PROFILE_SQL = column_profile_sql("trips", [(f.name, f.dataType.simpleString()) for f in TRIP_SCHEMA.fields])
FARE_STDDEV_POP_SQL = """
    SELECT count(fare_amount) FILTER (WHERE NOT isnan(fare_amount)) AS n,
           avg(fare_amount) FILTER (WHERE NOT isnan(fare_amount)) AS fare_mean,
           stddev_pop(fare_amount) FILTER (WHERE NOT isnan(fare_amount)) AS fare_stddev
    FROM trips"""
FARE_ZSCORE_SQL = f"""
    SELECT {_COLS}, CASE WHEN s.sd = 0 OR isnan(t.fare_amount) THEN NULL ELSE (t.fare_amount - s.m) / s.sd END
           AS fare_zscore
    FROM trips t, (SELECT avg(fare_amount) FILTER (WHERE NOT isnan(fare_amount)) AS m,
                          stddev_pop(fare_amount) FILTER (WHERE NOT isnan(fare_amount)) AS sd FROM trips) s"""
TIP_STDDEV_BAND_FILTER_SQL = f"""
    SELECT {_COLS} FROM trips t,
      (SELECT stddev_pop(tip_amount) FILTER (WHERE NOT isnan(tip_amount)) AS sd FROM trips) s
    WHERE t.tip_amount > 0 AND t.tip_amount < 3 * s.sd"""
FARE_HISTOGRAM_SQL = histogram_sql("SELECT * FROM trips", "fare_amount", 10)
FARE_OUTLIER_STUDY_SQL = histogram_sql(_FARE_KEPT, "fare_amount", 10)
TIP_BAND_HISTOGRAMS_SQL = (histogram_sql(_FARE_KEPT, "tip_amount", 22, "'all' AS hist") + " UNION ALL "
                           + histogram_sql(_TIP_BAND, "tip_amount", 50, "'band' AS hist"))
TRIPS_VENDOR_DAY_REVENUE_SQL = """
    SELECT VendorID, CAST(tpep_pickup_datetime AS DATE) AS pickup_day, count(*) AS trips,
           sum(total_amount) FILTER (WHERE NOT isnan(total_amount)) AS revenue,
           sum(tip_amount) FILTER (WHERE NOT isnan(tip_amount)) AS tips,
           count(*) FILTER (WHERE total_amount < 0) AS refunds
    FROM trips GROUP BY 1, 2"""
TRIPS_AS_LOADED_SQL = f"SELECT {_COLS} FROM trips"
TRIPS_PICKUP_RANGE_SCAN_SQL = """
    SELECT VendorID, tpep_pickup_datetime, trip_distance, fare_amount, tip_amount FROM trips
    WHERE tpep_pickup_datetime >= TIMESTAMPTZ '2024-03-20 00:00:00+00'"""
DELETE_WHOLE_DAY_PARTITIONS_SQL = f"""
    SELECT {_COLS} FROM trips
    WHERE NOT coalesce(tpep_pickup_datetime < TIMESTAMPTZ '2024-03-08 00:00:00+00', false)"""
VENDOR_PARTITION_ADDED_SQL = f"SELECT {_COLS} FROM trips WHERE VendorID = 2"
DELETE_LONG_OR_PRICEY_TRIPS_SQL = f"""
    SELECT {_COLS} FROM trips WHERE NOT coalesce(({_RATIO}) > 4.0 OR trip_distance > 2.0, false)"""
FARE_PER_DISTANCE_UPDATE_SQL = f"SELECT {_COLS}, CAST({_RATIO} AS FLOAT) AS fare_per_distance_unit FROM trips"
TAXI_FARE_CLEANUP_SQL = f"""
    SELECT * FROM (SELECT {_CLEANED_COLS.format(fpdu=f"CAST({_RATIO} AS FLOAT)")} FROM trips)
    WHERE NOT coalesce(fare_per_distance_unit > 4.0 OR distance > 2.0, false) AND fare_per_distance_unit IS NOT NULL"""
READ_TRIPS_VERSION_SQL = f"SELECT {_CLEANED_COLS.format(fpdu=f'CAST({_RATIO} AS FLOAT)')} FROM trips"
TAXI_ROLLBACK_FIRST_VERSION_SQL = f"SELECT {_CLEANED_COLS.format(fpdu='CAST(NULL AS FLOAT)')} FROM trips"
DESCRIBE_TRIPS_TABLE_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{name}', {i + 1}, '{dtype}', " + (
        "'The elapsed trip distance in miles reported by the taximeter.')" if name == "distance" else "NULL)")
    for i, (name, dtype) in enumerate([
        ("VendorID", "bigint"), ("tpep_pickup_datetime", "timestamp"), ("tpep_dropoff_datetime", "timestamp"),
        ("passenger_count", "double"), ("RatecodeID", "double"), ("store_and_fwd_flag", "string"),
        ("PULocationID", "bigint"), ("DOLocationID", "bigint"), ("payment_type", "bigint"), ("fare", "double"),
        ("distance", "double"), ("fare_per_distance_unit", "float"), ("extra", "double"), ("mta_tax", "double"),
        ("tip_amount", "double"), ("tolls_amount", "double"), ("improvement_surcharge", "double"),
        ("total_amount", "double"), ("congestion_surcharge", "double"), ("airport_fee", "double")])
) + ") AS d(col_name, position, data_type, comment)"
RENAMED_COLUMNS_READ_SQL = """
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance AS distance,
           RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount AS fare, extra,
           mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
           airport_fee,
           CASE WHEN tpep_pickup_datetime < TIMESTAMPTZ '2024-03-16 00:00:00+00' THEN NULL ELSE total_amount END
           AS fare_amount
    FROM trips"""
WIDENED_ADDED_COLUMNS_READ_SQL = f"""
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
           CASE WHEN tpep_pickup_datetime < TIMESTAMPTZ '2024-03-16 00:00:00+00' THEN NULL
                ELSE CAST({_RATIO} AS FLOAT) END AS fare_per_distance_unit,
           RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
           tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee
    FROM trips"""
TAXI_LOAD_VERSIONS_SQL = """
    SELECT batch_month, CAST(row_number() OVER (ORDER BY batch_month) AS INTEGER) AS version_seq,
           'append' AS operation, added_records,
           sum(added_records) OVER (ORDER BY batch_month ROWS UNBOUNDED PRECEDING) AS total_records
    FROM (SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS batch_month, count(*) AS added_records
          FROM trips GROUP BY 1)"""
ROUTE_TRIP_TIMES_SQL = """
    SELECT PULocationID, DOLocationID, count(*) AS trips, quantile_disc(seconds, 0.5) AS median_seconds,
           quantile_disc(seconds, 0.95) AS p95_seconds, quantile_disc(fare_amount, 0.5) FILTER (WHERE NOT isnan(fare_amount)) AS median_fare
    FROM (SELECT *, CAST(floor((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1000000) AS BIGINT) AS seconds
          FROM trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime) GROUP BY 1, 2"""
