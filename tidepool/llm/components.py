"""Connected components of a link table, in rounds of joins that each halve the distance to a component's least node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The least node of its component for every linked node but the least itself.

    ``links`` has long columns ``a`` and ``b``. Each round hangs a node's larger
    neighbours, and then the node and its smaller neighbours, on the least node
    among them, until every node hangs on one that hangs on no other. A node's
    neighbours are never gathered: only their minimum is. Returns node, component; no links give no rows.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _settled(edges):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # Larger neighbours move to the least one.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = stored(large, "links")
        # A node and its smaller neighbours move to the least one.
        small = large.groupBy("a").agg(F.min("b").alias("least"))
        edges = stored(large.join(small, "a").select(F.greatest("b", "least").alias("b"), "least").where("b <> least")
                       .unionAll(small.select(F.col("a").alias("b"), "least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _settled(edges: DataFrame) -> bool:
    """Whether each larger node ``a`` hangs on one smaller node ``b`` that hangs on no other."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 OR up = 1 AND down = 1").isEmpty()
