"""Connected components of an undirected graph, entirely as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.checkpoints import work_dir


def _least_neighbours(edges: DataFrame) -> DataFrame:
    """Each node with the least of itself and its neighbours."""
    return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least one around it."""
    around = _both_ways(edges)
    return around.join(_least_neighbours(around), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = _least_neighbours(down)
    return down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(low.select("a", F.col("low").alias("b")))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(node, root)`` of every node in ``edges`` (two columns of one integer type).

    ``root`` is the least node of the component.  Alternates the two star steps until
    the edges no longer change; that takes a number of rounds logarithmic in the
    longest path.  Each round is written to the checkpoint folder, so a lost executor
    costs one round at most.  Self-loops, repeated edges and an empty graph are fine;
    rows with a null end are ignored.
    """
    folder = work_dir(spark, "components")
    first, second = edges.columns
    edges = edges.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a <> b").distinct()
    before, turn = None, 0
    while True:
        edges.write.parquet(path := f"{folder}/{turn}")
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before, turn = state, turn + 1
        edges = _small_star(_large_star(edges)).where("a <> b").distinct()
