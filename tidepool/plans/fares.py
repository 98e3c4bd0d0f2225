"""What a taxi trip should cost, learned from earlier trips."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.stats import finite
from tidepool.plans.trips import PICKUP, trips

LEARN_UNTIL = "2024-03-20 00:00:00+00:00"
SHOWN = ["VendorID", PICKUP, "tpep_dropoff_datetime", "trip_distance", "RatecodeID", "PULocationID", "DOLocationID", "fare_amount"]
FEATURES = ["distance", "minutes", "rate"]


def with_features(df: DataFrame) -> DataFrame:
    """Distance, duration and rate code as bounded numbers; unknown ones are -1. No column of money is read."""
    minutes = (F.unix_micros("tpep_dropoff_datetime") - F.unix_micros(PICKUP)) / 60_000_000
    values = {"distance": F.col("trip_distance"), "minutes": minutes, "rate": F.col("RatecodeID")}
    known = df.select("*", *(F.greatest(F.least(F.coalesce(finite(c.cast("double")), F.lit(-1.0)), F.lit(1e6)), F.lit(-1.0)).alias(f"_{name}") for name, c in values.items()))
    return VectorAssembler(inputCols=[f"_{name}" for name in FEATURES], outputCol="_features").transform(known)


def estimate_fares(past: DataFrame, coming: DataFrame) -> DataFrame:
    """``coming`` trips with ``expected_fare``, learned from the positive fares of ``past`` ones.

    A forest of regression trees estimates the logarithm of the fare, so a few
    absurd fares weigh little, and every estimate lies within the fares seen.
    Without any positive fare to learn from, estimates are NULL.
    """
    learned = with_features(past.where((F.col("fare_amount") > 0) & (F.col("fare_amount") < float("inf")))).select("_features", F.log("fare_amount").alias("_log"))
    if learned.isEmpty():
        return coming.withColumn("expected_fare", F.lit(None).cast("double"))
    forest = RandomForestRegressor(featuresCol="_features", labelCol="_log", predictionCol="_expected", numTrees=20, maxDepth=8,
                                   maxBins=64, minInstancesPerNode=10, featureSubsetStrategy="all", seed=7).fit(learned)
    rows = forest.transform(with_features(coming))
    return rows.select(*(F.col(f"`{c}`") for c in coming.columns), F.exp("_expected").alias("expected_fare"))


def trip_fare_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The expected beside the charged fare of late trips, so that wrong fares stand out."""
    df = trips(spark, base_dir).select(*SHOWN)
    early = F.col(PICKUP) < F.lit(LEARN_UNTIL).cast("timestamp")
    return estimate_fares(df.where(early), df.where(~early))
