"""Groups of texts that share nearly all of their word 3-grams, found with odd sketches.

Every distinct set of 3-grams is sampled by MinHash functions. Sets that agree on a band of
samples meet; the parity of all samples, folded into 1024 bits, then tells very similar sets
from less similar ones (Mitzenmacher, Pagh and Pham, 2014), and only pairs that pass are
compared in full. Sets first meet the most popular set of their band, which joins a large
group at the cost of one comparison a text; what is still apart then meets all others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import exp, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanvault.llm.batches import bounded
from scanvault.llm.components import components, written
from scanvault.llm.near_duplicates import shared_counts, shingles
from scanvault.llm.sequences import mixed, text_bytes
from scanvault.session import ship_package

WORDS = 3
#: Links need this many hundredths of all 3-grams of both texts in common.
PERCENT = 85
SAMPLES, BITS = 512, 1024
#: With these bands, one in 100,000 pairs right at the limit shares none.
BANDS, BAND_SAMPLES = 24, 6
#: Pairs at the limit pass the sketches unless chance drives them this many deviations away.
DEVIATIONS = 5
#: Sets are compared in parts of so many 3-grams; each set counts as ``SET_GRAMS`` more.
PART_GRAMS, SET_GRAMS = 1 << 18, 100


def differing_bits() -> int:
    """How many bits of two sketches may differ for a pair that is worth a full comparison."""
    same = PERCENT / 100
    left = exp(-4 * (1 - same) * SAMPLES / BITS)
    expected = BITS / 2 * (1 - left)
    spread = sqrt((2 * left) ** 2 * SAMPLES * same * (1 - same) + BITS / 4 * (1 - left ** 2))
    return round(expected + DEVIATIONS * spread)


def lowered(column: pa.Array) -> pa.Array:
    """The texts with A to Z in lower case."""
    data, offsets = text_bytes(column)
    data = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
    return pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))


def min_hashes(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of ``SAMPLES`` minima for each non-empty set; sets lie end to end and begin at ``first``."""
    values = (values >> np.uint64(32)).astype(np.uint32)
    seeds = mixed(np.arange(2 * SAMPLES), 5).astype(np.uint32)
    out, scratch = np.empty((SAMPLES, len(first)), np.uint32), np.empty_like(values)
    for i, (flip, factor) in enumerate(zip(seeds[:SAMPLES], seeds[SAMPLES:] | np.uint32(1))):
        np.bitwise_xor(values, flip, out=scratch)
        np.multiply(scratch, factor, out=scratch)
        np.minimum.reduceat(scratch, first, out=out[i])
    return out.T


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One hash for each band of samples."""
    chosen = samples[:, :BANDS * BAND_SAMPLES].astype(np.uint64) | (np.arange(BANDS * BAND_SAMPLES, dtype=np.uint64) << np.uint64(32))
    return mixed(mixed(chosen, 6).reshape(len(samples), BANDS, BAND_SAMPLES).sum(axis=2), 7).view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """For each set the parity of its samples that fall on each bit, as 64-bit integers."""
    out = np.empty((len(samples), BITS // 64), np.int64)
    for at in range(0, len(samples), 1000):
        part = samples[at:at + 1000].astype(np.uint64) | (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))
        bit = (mixed(part, 8) % np.uint64(BITS)).astype(np.int64) + BITS * np.arange(len(part))[:, None]
        odd = np.bincount(bit.ravel(), minlength=BITS * len(part)) & 1
        out[at:at + 1000] = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(part), -1)
    return out


def _sampled(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Every row with a number, its text, the size and digest of its 3-gram set, its bands and its sketch."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in bounded(batches):
            values, first = shingles(lowered(batch["text"]), WORDS)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values, seed))]) for seed in (3, 4)]
            digest = np.stack([s[first[1:]] - s[first[:-1]] for s in sums], axis=1)
            full = np.flatnonzero(np.diff(first))
            keys, sketch = [None] * batch.num_rows, [None] * batch.num_rows
            if len(full):
                samples = min_hashes(values, first[:-1][full])
                for i, k, s in zip(full, band_keys(samples), odd_sketches(samples)):
                    keys[i], sketch[i] = k, s
            numbers = pa.list_(pa.int64())
            yield pa.record_batch({
                "id": batch["id"], "row": pa.array(np.arange(number, number + batch.num_rows)),
                "n": pa.array(np.diff(first), pa.int64()), "digest": pa.array([x.tobytes() for x in digest], pa.binary()),
                "keys": pa.array(keys, numbers), "sketch": pa.array(sketch, numbers), "text": batch["text"]})
            number += batch.num_rows

    kind = rows.schema["id"].dataType.simpleString()
    return written(rows.mapInArrow(sample, f"id {kind}, row bigint, n bigint, digest binary, keys array<bigint>, "
                                           "sketch array<bigint>, text string"), "sampled")


def _dealt(x: DataFrame, y: DataFrame, sets: DataFrame) -> DataFrame:
    """Both sides with their texts, cut into parts of bounded size under each ``lead``; every part meets every other."""
    sides = [side.join(sets, "row") for side in (x, y)]
    parts = [side.groupBy("lead").agg(F.ceil(F.sum(F.col("n") + SET_GRAMS) / PART_GRAMS).cast("int").alias(f"parts_{name}"))
             for side, name in zip(sides, "xy")]
    counts = parts[0].join(parts[1], "lead")
    out = []
    for side, own, other in zip(sides, "xy", "yx"):
        out.append(side.join(counts, "lead").withColumn(own, F.pmod(F.xxhash64("row"), f"parts_{own}").cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(f"parts_{other}") - 1))).select(
                "lead", "x", "y", F.lit(own == "x").alias("left"), "row", "root", "sketch", "text"))
    return out[0].union(out[1])


def links_between(x: DataFrame, y: DataFrame, sets: DataFrame) -> DataFrame:
    """Find links (``a``, ``b``) between sets of ``x`` and sets of ``y`` with the same ``lead``.

    A set gets one link for each component (``root``) but its own that it has links to.
    Sketches rule pairs out, and the rest is compared in full inside the task, so that rows
    grow with the number of sets and not with that of pairs.
    """
    def unpacked(side: pa.Table) -> tuple:
        values, first = shingles(lowered(side["text"].combine_chunks()), WORDS)
        sketch = side["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, BITS // 64)
        return side["row"].to_numpy(), side["root"].to_numpy(), np.diff(first), sketch, [
            values[s:e] for s, e in zip(first, first[1:])]

    def compare(part: pa.Table) -> pa.Table:
        found, left = [], part["left"]
        others, roots, sizes, sketches, theirs = unpacked(part.filter(pc.invert(left)))
        for row, root, size, sketch, grams in zip(*unpacked(part.filter(left))):
            apart = np.bitwise_count(sketches ^ sketch).sum(axis=1)
            near = (apart <= differing_bits()) & (roots != root)
            near &= 100 * np.minimum(sizes, size) >= PERCENT * np.maximum(sizes, size)
            near, done = np.flatnonzero(near), set()
            for i in near[np.argsort(apart[near], kind="stable")]:
                if roots[i] not in done:
                    both = int(shared_counts([grams], [theirs[i]])[0, 0])
                    if 100 * both >= PERCENT * (int(size) + int(sizes[i]) - both):
                        done.add(roots[i])
                        found.append((row, others[i]))
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    parts = _dealt(x, y, sets).groupBy("lead", "x", "y")
    return written(parts.applyInArrow(compare, "a bigint, b bigint"), "links")


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_shingles`` and ``component_id``.

    Texts are linked if the sets of their lower-case (A to Z) word 3-grams have 85 of 100
    elements in common; a text with fewer words has one n-gram of all of them. Components
    are what links connect, named by their smallest id. Texts without words, null included,
    are linked with nothing. Equal texts are one component however often they occur, and
    repeated rows are kept; null ids name a component only if it has no other id. Very long
    texts are compared whole, and other columns are left out.
    """
    ship_package(docs.sparkSession)
    rows = _sampled(docs, id_column, text_column)
    sets = written(rows.where("n > 0").groupBy("digest").agg(F.min("row").alias("row"), F.min("id").alias("low")), "sets")
    single = sets.select("row")
    placed = rows.select("row", F.explode("keys").alias("key")).join(single, "row", "left_semi")
    bands = placed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    met = written(placed.join(bands, "key"), "bands")
    # The set that meets most others leads its bands: the text that variants were made from, if it is there.
    popular = met.groupBy("row").agg(F.sum("size").alias("met"))
    leads = met.join(popular, "row").groupBy("key").agg(F.max(F.struct("met", "row"))["row"].alias("lead"))
    member = written(met.join(leads, "key").select("lead", "row").distinct(), "members")
    whole = written(rows.select("row", "n", "sketch", "text").join(popular.select("row"), "row", "left_semi"), "compared")

    own = F.col("row").alias("root")
    links = links_between(member.where("row = lead").select("lead", "row", own),
                          member.where("row <> lead").select("lead", "row", own), whole)
    roots = components(links)

    member = member.join(roots.withColumnsRenamed({"a": "row", "b": "root"}), "row", "left").join(
        roots.withColumnsRenamed({"a": "lead", "b": "lead_root"}), "lead", "left")
    member = member.select("lead", "row", F.coalesce("root", "row").alias("root"), F.coalesce("lead_root", "lead").alias("lead_root"))
    apart = written(member.where("root <> lead_root").select("lead", "row", "root"), "apart")
    others = member.where("row <> lead").join(apart.select("lead").distinct(), "lead", "left_semi").select("lead", "row", "root")
    more = links_between(apart, others, whole)
    if not more.isEmpty():
        roots = components(links.union(more))

    grouped = sets.join(roots.withColumnsRenamed({"a": "row", "b": "root"}), "row", "left").withColumn(
        "root", F.coalesce("root", "row"))
    names = grouped.groupBy("root").agg(F.min("low").alias("component_id"))
    named = grouped.join(names, "root").select("digest", "component_id")
    alone = rows.where("n = 0").select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.col("id").alias("component_id"))
    return rows.where("n > 0").select("id", "n", "digest").join(named, "digest").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id").union(alone)


def near_copy_components(spark: SparkSession, tables: str) -> DataFrame:
    """The component of near copies of every document; the document that names it is kept."""
    found = near_copies(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
