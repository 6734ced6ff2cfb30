"""Chat logs as training text: one rendering of each conversation, without logged snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Turns (``conv_id, turn, role, text``) of conversations that no longer one begins with.

    Chat logs often hold a snapshot after each turn. Every turn gets a rolling hash of the
    conversation up to it; a conversation whose last hash is met before the end of another
    one is a snapshot and goes. Of equal conversations the smallest id stays.

    Turns are ordered by ``turn``, then role and text; repeated rows count once; null roles
    and texts equal only null; rows without ``conv_id`` belong to no conversation and are
    left out; an empty table gives no rows; other columns are ignored. Adds ``place``, from 1.
    """
    rows = turns.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rows.withColumn("place", F.row_number().over(order))
    value = F.struct("place", F.col("role").isNull(), "role", F.col("text").isNull(), "text")
    rolling = placed.select(
        "conv_id", "place",
        F.bit_xor(F.xxhash64(F.lit(1), value)).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("a"),
        F.bit_xor(F.xxhash64(F.lit(2), value)).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("b"),
        F.lead("place").over(order).isNull().alias("last"))
    whole = rolling.where("last").groupBy("place", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    begun = rolling.where("not last").select("place", "a", "b").distinct()
    kept = whole.join(begun, ["place", "a", "b"], "left_anti").select("conv_id")
    return placed.join(kept, "conv_id", "left_semi")


def render(turns: DataFrame) -> DataFrame:
    """One text per conversation: each turn between role markers, in order.

    Marker strings inside a turn are broken up, so that a text cannot open a turn of its own.
    A null role is ``unknown`` and a null text is empty.
    """
    def inert(column: str, default: str):
        return F.replace(F.coalesce(F.col(column), F.lit(default)), F.lit("<|"), F.lit("< |"))

    line = F.concat(F.lit("<|"), inert("role", "unknown"), F.lit("|>\n"), inert("text", ""), F.lit("\n<|end|>\n"))
    return turns.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), F.array_sort(F.collect_list(F.struct("place", line.alias("line")))).alias("lines"),
    ).select("conv_id", "n_turns", F.array_join("lines.line", "").alias("text"))


def rendered_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Every maximal conversation as one training text."""
    return render(maximal_conversations(spark.read.parquet(f"{tables}/conversations.parquet")))
