"""Roots and proofs against trees built by hand with hashlib."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from scanvault.llm.merkle import folded, manifest_audit, merkle_proofs, row_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(digests):
    """The root of a list of digests, and for each of them its siblings on every level."""
    place, proofs = list(range(len(digests))), [[] for _ in digests]
    while len(digests) > 1:
        for i, at in enumerate(place):
            low, run = at // 16 * 16, digests[at // 16 * 16:at // 16 * 16 + 16]
            proofs[i].append(("".join(run[:at - low]), "".join(run[at - low + 1:])))
        place = [at // 16 for at in place]
        digests = [sha("".join(digests[i:i + 16])) for i in range(0, len(digests), 16)]
    return digests[0], proofs


def expected(rows):
    """doc_id -> (leaf, subroot, root, siblings) for rows (doc_id, source, leaf)."""
    groups = {}
    for doc, source, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(source, []).append((doc, leaf))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    below = {s: tree([leaf for _, leaf in groups[s]]) for s in names}
    root, above = tree([below[s][0] for s in names])
    return sorted((str(doc), leaf, below[s][0], root, tuple(below[s][1][i] + above[k]))
                  for k, s in enumerate(names) for i, (doc, leaf) in enumerate(groups[s]))


@pytest.mark.parametrize("sizes", [[1], [2], [16], [17], [257, 1, 40], [1] * 18, [300, *[2] * 20]])
def test_proofs_match_trees_built_by_hand(spark, sizes):
    rng = random.Random(len(sizes))
    names = [None, "", "é", "z", "Z", "\U0001f600", "￿"] + [f"s{i}" for i in range(30)]
    rows = [(i * 1000 + k, names[i], sha(f"{i} {k}")) for i, n in enumerate(sizes) for k in range(n)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string")
    out = merkle_proofs(table, "source", "doc_id", "leaf").withColumn("end", folded(F.col("leaf"), F.col("siblings"))).collect()
    got = sorted((str(r.doc_id), r.leaf, r.subroot, r.root, tuple(map(tuple, r.siblings))) for r in out)
    assert got == expected(rows)
    assert all(r.end == r.root for r in out)


def test_odd_rows_are_leaves_of_their_own(spark):
    rows = [(None, None, "a"), (1, "s", "b"), (1, "s", "b"), (1, "s", "a"), (None, "s", "c")]
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string").withColumns(
        {"leaf": F.sha2("leaf", 256), "root": F.lit("clash"), "tree": F.lit(1), "digest": F.lit(2), "children": F.lit(3)})
    out = merkle_proofs(table, "source", "doc_id", "leaf")
    got = sorted((str(r.doc_id), r.leaf, r.subroot, r.root, tuple(map(tuple, r.siblings))) for r in out.collect())
    assert got == expected([(i, s, sha(x)) for i, s, x in rows])
    assert set(table.columns) | {"subroot", "siblings"} == set(out.columns)
    assert merkle_proofs(table.limit(0), "source", "doc_id", "leaf").count() == 0


def test_digests_tell_rows_apart(spark):
    rows = [("a", None), (None, "a"), ("", "a"), ("a", ""), ("1:a", "b"), ("1", ":ab"), (None, None), ("é" * 200_000, "-")]
    out = spark.createDataFrame(rows, "x string, y string").select("x", "y", row_digest(F.col("x"), F.col("y")).alias("d")).collect()
    def part(v):
        return "-" if v is None else f"{len(v.encode())}:{v}"
    assert [r.d for r in out] == [sha(part(r.x) + part(r.y)) for r in out]
    assert len({r.d for r in out}) == len(rows)


def test_changed_documents_are_noticed(spark, documents, tmp_path):
    import zlib
    texts = [None, "", "lower case", "Some Capitals"] * 12
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    for r in manifest_audit(spark, str(tmp_path)).collect():
        changed = zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and r.doc_id % 4 == 3
        assert r.verified == (not changed) == (r.folded_root == r.root)
