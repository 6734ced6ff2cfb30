"""Connected components of an edge table, in a number of steps that grows with its logarithm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanvault.session import new_output_dir


def written(frame: DataFrame, job: str) -> DataFrame:
    """The frame as a table in the shared work folder, which lost executors cannot take along."""
    path = new_output_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours on the smallest one: the larger neighbours of each node, or the smaller ones."""
    if large:
        sides = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = sides.join(low, "a")
    if large:
        hung = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        hung = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", F.col("low").alias("b")))
    return hung.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Rows (``a``, ``b``): every node but the smallest of its component, and that smallest node.

    ``edges`` has columns ``a`` and ``b`` of type long; loops and repeated edges do no harm.
    """
    edges = edges.where("a <> b").select("a", "b")
    before = None
    while True:
        edges = written(_star(_star(edges, True), False), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return edges
        before = now
