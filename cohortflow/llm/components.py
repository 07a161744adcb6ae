"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked with, for columns ``a`` and ``b``.

    Alternating star steps: every node hands its smallest neighbour first to
    its larger and then to its smaller neighbours, until nothing changes.
    Nodes without an edge to another one do not appear.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
        larger = larger.unionAll(least.where("a <> root").select("a", F.col("root").alias("b"))).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
        edges = stored(smaller.unionAll(smallest.select("a", F.col("root").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node")
        before = now
