"""A Merkle tree over a table's rows: one root for the whole table and a proof for every row.

Rows are leaves of a tree for each group, and the group roots are leaves of a tree on top.
Up to 16 consecutive nodes share a parent. Proofs come from pointer jumping: every inner
node knows its siblings on the way to an ancestor, and joining the nodes with themselves
doubles that way until all have reached the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanvault.llm.components import written

FANOUT = 16
#: Names the tree of group roots; the names of group trees are empty or begin with "=".
TOP = "^"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_digest(*columns: Column) -> Column:
    """SHA-256 over all values, each led by its length in bytes, so that no two rows read alike; null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(digest: Column, siblings: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings on every level."""
    return F.aggregate(siblings, digest, lambda low, step: F.sha2(F.concat(step["left"], low, step["right"]), 256))


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Number the nodes of each tree from 0 (``at``), without gathering a tree in one task.

    Rows are sorted over all tasks; where a tree's share of a task begins follows from
    counts with one row for each tree and task.
    """
    by = [F.col(c) for c in ("tree", *order)]
    nodes = written(nodes.repartitionByRange(*by).sortWithinPartitions(*by, "digest").withColumn(
        "place", F.monotonically_increasing_id()), "merkle_order")
    nodes = nodes.withColumn("part", F.shiftright("place", 33))
    shares = nodes.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select("tree", "part", F.sum("n").over(whole).alias("size"),
                           (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return nodes.join(shares, ["tree", "part"]).withColumn("at", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def _parents(nodes: DataFrame, *kept: str) -> DataFrame:
    """One row for every run of consecutive nodes, with these in order and the digest over all of theirs."""
    run = nodes.groupBy("tree", "size", F.floor(F.col("at") / FANOUT).alias("at")).agg(
        F.array_sort(F.collect_list(F.struct("at", "digest", *kept))).alias("children"))
    together = F.sha2(F.array_join("children.digest", ""), 256)
    return run.withColumn("digest", F.when(F.col("size") == 1, F.col("children")[0]["digest"]).otherwise(together))


def _node(level: int, at: Column | str = "at") -> Column:
    return F.concat_ws("/", "tree", F.lit(level), at)


def _steps(parents: DataFrame, level: int) -> DataFrame:
    """For every child its digests' neighbours to the left and right (``path``) and its parent (``up``)."""
    child = parents.select("tree", _node(level).alias("up"), "children", F.posexplode("children").alias("i", "child"))
    return child.select(_node(level - 1, F.col("child.at")).alias("node"), "up", F.array(_siblings()).alias("path"))


def _siblings() -> Column:
    digests = F.col("children.digest")
    return F.struct(F.array_join(F.slice(digests, F.lit(1), F.col("i")), "").alias("left"),
                    F.array_join(F.slice(digests, F.col("i") + 2, F.lit(FANOUT)), "").alias("right"))


def _climb(runs: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Build trees upwards from nodes on level 1; returns their tops and the steps between levels."""
    tops, steps, level, nodes = [], [], 1, runs.select("tree", "size", "at", "digest")
    while True:
        done = F.col("size") <= FANOUT ** level
        tops.append(nodes.where(done).select("tree", "digest", _node(level).alias("node")))
        nodes = nodes.where(~done)
        if nodes.isEmpty():
            break
        level += 1
        parents = written(_parents(nodes), "merkle_level")
        steps.append(_steps(parents, level))
        nodes = parents.select("tree", "size", "at", "digest")
    found = tops[0]
    for part in tops[1:]:
        found = found.union(part)
    return written(found, "merkle_tops"), steps


def merkle_proofs(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``siblings`` to rows with a digest.

    Leaves are ordered by ``order`` within each group and groups by name, null first; rows
    with the same ``order`` are ordered by digest, so repeated rows are leaves of their own.
    ``siblings`` lists for every level the digests to the left and right of the row's
    branch, from the bottom up; ``folded`` leads from there to the root. A group with a
    single row is represented by that row's digest. An empty table gives no rows. Columns
    of these three names are replaced; texts of any length take part through their digests.
    """
    rows = rows.drop("subroot", "root", "siblings")
    leaves = written(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct("*").alias("row")), "merkle_leaves")
    runs = written(_parents(_placed(leaves, "order"), "row"), "merkle_runs")
    subroots, steps = _climb(runs)

    top = _placed(subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("order"), "digest", "node"), "order")
    top_runs = written(_parents(top, "node"), "merkle_top")
    roots, top_steps = _climb(top_runs)
    root = roots.first()
    if root is None:
        text = "string"
        return rows.withColumns({"subroot": F.lit(None).cast(text), "root": F.lit(None).cast(text), "siblings": F.lit(
            None).cast("array<struct<left:string,right:string>>")})
    joined = top_runs.where("size > 1").select("tree", _node(1).alias("up"), "children", F.posexplode("children").alias("i", "child"))
    nodes = joined.select("child.node", "up", F.array(_siblings()).alias("path"))
    for part in [*steps, *top_steps]:
        nodes = nodes.union(part)
    nodes = nodes.withColumn("up", F.when(F.col("up") != root["node"], F.col("up")))
    while True:
        nodes = written(nodes, "merkle_paths")
        if nodes.where("up is not null").isEmpty():
            break
        above = nodes.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("more"))
        nodes = nodes.join(above, "up", "left").select(
            "node", F.col("next").alias("up"), F.concat("path", F.coalesce("more", F.array())).alias("path"))

    whole = runs.select("tree", "size", "children", _node(1).alias("node")).join(nodes.select("node", "path"), "node", "left").join(
        subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    leaf = whole.select("size", "path", "subroot", "children", F.posexplode("children").alias("i", "child"))
    first = F.when(F.col("size") > 1, F.array(_siblings())).otherwise(F.array())
    return leaf.select("child.row.*", "subroot", F.lit(root["digest"]).alias("root"),
                       F.concat(first, F.coalesce("path", F.array())).alias("siblings"))


def manifest_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Prove every document against the root of the whole table.

    A fifth of the documents, chosen by a checksum of their ids, is checked with its text
    in lower case, as if it had been tampered with: ``verified`` is false where that
    changed the text.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    text = F.col("text")
    chosen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = docs.select("doc_id", "source", row_digest(*fields, text).alias("leaf"),
                         F.when(chosen, row_digest(*fields, F.translate(text, UPPER, LOWER))).alias("tampered"))
    proofs = merkle_proofs(leaves, "source", "doc_id", "leaf")
    levels = F.transform("siblings", lambda step: F.concat(step["left"], step["right"]))
    found = proofs.withColumn("folded_root", folded(F.coalesce("tampered", "leaf"), F.col("siblings")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(levels, ""), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
