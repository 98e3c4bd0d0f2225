"""Statistics: moments, z-scores, outlier and band filters, histograms, profiles.

Every statistic is one aggregate over the data (partial, then final), and
the single row of results joins back as a broadcast; the 1-row side has a
proven size bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def finite(c: Column) -> Column:
    """The value, or NULL for NULL and NaN, so aggregates skip both."""
    return F.when(~F.isnan(c), c)


def moments(df: DataFrame, column: str, prefix: str = "") -> DataFrame:
    """One row: n, mean and population deviation of non-NULL, non-NaN values."""
    x = finite(F.col(column))
    return df.agg(
        F.count(x).alias(f"{prefix}n"),
        F.avg(x).alias(f"{prefix}mean"),
        F.stddev_pop(x).alias(f"{prefix}stddev"),
    )


def with_zscore(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add (x - mean) / population deviation over the whole input.

    NULL when x is NULL or NaN, or when the deviation is 0 or NULL.
    """
    stats = F.broadcast(moments(df, column, "_z_"))
    x = finite(F.col(column))
    z = F.when(F.col("_z_stddev") != 0, (x - F.col("_z_mean")) / F.col("_z_stddev"))
    return df.crossJoin(stats).select(*[F.col(c) for c in df.columns], z.alias(out))


def zscore_outlier_filter(df: DataFrame, column: str, limit: float = 3.0) -> DataFrame:
    """Keep rows with |z| < limit, then rows with a positive value.

    Statistics come from the unfiltered rows; NULL values, and every row
    when the deviation is zero, are dropped.
    """
    scored = with_zscore(df, column, "_z")
    return scored.where((F.abs(F.col("_z")) < limit) & (F.col(column) > 0)).drop("_z")


def stddev_band_filter(df: DataFrame, column: str, width: float = 3.0) -> DataFrame:
    """Keep rows with 0 < x < width * population deviation of x.

    The band starts at zero, not at the mean.
    """
    stats = F.broadcast(moments(df, column, "_b_").select("_b_stddev"))
    x = F.col(column)
    keep = (x > 0) & (x < F.lit(width) * F.col("_b_stddev"))
    return df.crossJoin(stats).where(keep).select(*[F.col(c) for c in df.columns])


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width bin counts between the smallest and largest value.

    Returns bin, lower, upper, row_count with every bin listed, empty ones
    with 0; no rows when there are no values. bin = min(floor((x - lo) / w),
    n - 1) with w = (hi - lo) / n, or 0 for every value when hi = lo.
    Only the n bin counts leave the executors.
    """
    spark = df.sparkSession
    values = df.select(finite(F.col(column)).alias("x")).where(F.col("x").isNotNull())
    bounds = F.broadcast(values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")))
    n = F.lit(bins)
    width = (F.col("hi") - F.col("lo")) / n
    bin_of = F.when(
        F.col("hi") == F.col("lo"), F.lit(0)
    ).otherwise(F.least(F.floor((F.col("x") - F.col("lo")) / width), n - 1)).cast("int")
    counts = values.crossJoin(bounds).groupBy(bin_of.alias("bin")).agg(F.count("*").alias("row_count"))
    all_bins = (
        spark.range(bins).select(F.col("id").cast("int").alias("bin"))
        .crossJoin(bounds.where(F.col("lo").isNotNull()))
    )
    return (
        all_bins.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.col("lo") + F.col("bin") * width).alias("lower"),
            (F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        )
    )


def value_bounds(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per ``key``: record_count, and each column as a struct of its nulls and its low and high value, NaN ignored.

    Spark sorts whole rows to find the bounds of text. So rows are first
    counted by their distinct texts, which takes no sort, and only these
    counts are sorted.
    """
    types = {f.name: f.dataType for f in df.select(*columns).schema.fields}
    texts = [c for c in columns if isinstance(types[c], T.StringType)]
    partial, final = [F.count("*").alias("_rows")], [F.sum("_rows").alias("record_count")]
    for c in columns:
        if c in texts:
            nulls, low, high = F.when(F.col(c).isNull(), F.col("_rows")).otherwise(0), F.col(c), F.col(c)
        else:
            value = finite(F.col(c)) if isinstance(types[c], (T.DoubleType, T.FloatType)) else F.col(c)
            partial.append(F.struct(F.count_if(F.col(c).isNull()).alias("nulls"), F.min(value).alias("low"), F.max(value).alias("high")).alias(c))
            nulls, low, high = F.col(f"{c}.nulls"), F.col(f"{c}.low"), F.col(f"{c}.high")
        final.append(F.struct(F.sum(nulls).alias("nulls"), F.min(low).alias("low"), F.max(high).alias("high")).alias(c))
    return df.groupBy(key, *texts).agg(*partial).groupBy(key).agg(*final)


def column_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: name, position, type, non-NULL count and row count.

    All counts come from a single aggregate pass; NaN counts as non-NULL.
    """
    spark = df.sparkSession
    columns = columns or df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(columns)],
    )
    meta = spark.createDataFrame(
        [(c, i + 1, types[c]) for i, c in enumerate(columns)],
        "column_name string, position int, data_type string",
    )
    stacked = counts.select(
        F.col("_rows").alias("row_count"),
        F.explode(F.array(*[
            F.struct(F.lit(i + 1).alias("position"), F.col(f"_nn{i}").alias("non_null_count"))
            for i in range(len(columns))
        ])).alias("s"),
    ).select("s.position", "s.non_null_count", "row_count")
    return meta.join(F.broadcast(stacked), "position").select(
        "column_name", "position", "data_type", "non_null_count", "row_count")
