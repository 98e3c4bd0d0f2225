"""Fare estimates on trips of the given tables and on odd trips made up for the tests."""

import os

import numpy as np
from pyspark.sql import functions as F

from tidepool.plans.fares import SHOWN, estimate_fares, trip_fare_estimates
from tidepool.plans.trips import trips


def test_estimates_are_near_the_charged_fares(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    rows = trip_fare_estimates(spark, base).toPandas()
    early = trips(spark, base).where("tpep_pickup_datetime < '2024-03-20' AND fare_amount > 0").select("fare_amount").toPandas()["fare_amount"]
    assert len(rows) + trips(spark, base).where("tpep_pickup_datetime < '2024-03-20'").count() == trips(spark, base).count()
    assert np.isfinite(rows["expected_fare"]).all()
    charged = rows[rows["fare_amount"] > 0]
    error = (charged["expected_fare"] - charged["fare_amount"]).abs().median()
    assert error <= 0.4 * (early.median() - charged["fare_amount"]).abs().median()


def test_odd_trips_get_an_estimate_that_ignores_their_fare(spark, data_dir):
    past = trips(spark, os.path.join(data_dir, "sf0.001")).select(*SHOWN)
    odd = [past.limit(1).withColumn("trip_distance", F.lit(d).cast("double")).withColumn("RatecodeID", F.lit(r).cast("double")).withColumn("fare_amount", F.lit(fare).cast("double"))
           for d, r in ((None, None), ("NaN", "Infinity"), ("-Infinity", 1e300)) for fare in (None, 1e9)]
    rows = odd[0]
    for more in odd[1:]:
        rows = rows.unionAll(more)
    fares = [r.expected_fare for r in estimate_fares(past, rows).collect()]
    assert np.isfinite(fares).all() and fares[::2] == fares[1::2]
    assert [r.expected_fare for r in estimate_fares(past.where("fare_amount < 0"), rows).collect()] == [None] * 6
