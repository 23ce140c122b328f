"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared scratch folder and read again, which cuts their lineage."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    # As a written table, so that the join can split the edges of a hub over several tasks.
    return both.join(written(least, "least-neighbours"), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").filter("b != least").select(F.col("b").alias("a"), "least")
    return others.union(least).select("a", F.col("least").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Nodes of the edges ``(a, b)`` with their component's smallest node: ``node, component``.

    Alternates two kinds of star contraction until nothing changes, which takes a number of
    passes logarithmic in the size of the largest component.  Neighbours are only ever reduced
    to their minimum, so a node linked to a third of all others is no burden on one task.
    Edges with a null end and loops link nothing; a node with only such edges is not returned.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b")
    state = None
    while True:
        edges = written(edges, "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        edges = _small_star(_large_star(edges))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
