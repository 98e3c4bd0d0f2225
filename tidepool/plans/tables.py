"""Reports over the tables that the other jobs build."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.lake.table import PartitionField
from tidepool.plans.logs import log_table
from tidepool.plans.permits import permits_table
from tidepool.plans.trips import DAY_LAYOUT, cleaned_table


def extended_table_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trips, permits and log tables in full: columns, partition layout and properties."""
    trips, _ = cleaned_table(spark, base_dir)
    trips.set_partitioning([*DAY_LAYOUT, PartitionField("VendorID")])
    permits = permits_table(spark, base_dir, "described")
    permits.set_property("write.wap.enabled", "true")
    tables = {"trips": trips, "permits": permits, "logs": log_table(spark, base_dir)}
    return reduce(DataFrame.unionByName, (table.describe_fully().select(F.lit(name).alias("table_name"), "*") for name, table in tables.items()))
