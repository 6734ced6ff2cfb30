"""Groups of documents that share most of their word 5-grams.

MinHash signatures are cut into the paths of several prefix tries (LSH forest; Bawa, Condie and
Ganesan, 2005). Matched prefixes are shortened until pairs at the limit share one in some trie
as often as wanted; texts that do are compared on their full sets. Texts are compared pack by
pack, so that a large group gives counts and a few links for each pair of packs, not a row for
each pair of texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from scanvault.llm.batches import bounded
from scanvault.llm.components import components, written
from scanvault.llm.sequences import mixed, text_bytes, window_hashes, word_hashes, word_spans
from scanvault.session import ship_package

WORDS = 5
SIMILARITY = 0.8
#: How likely a pair right at the limit is found; more similar pairs are missed still less.
RECALL = 0.9999
TREES, DEPTH = 32, 12
#: The n-grams of a pack; each text counts as ``TEXT_GRAMS`` more, which bounds their number.
PACK_GRAMS, TEXT_GRAMS = 1 << 16, 100
COLUMNS = 4096
#: Bits of the filter that spares rows without a partner a shuffle; its table has at most a 64th as many rows.
FILTER_BITS = 1 << 26


def shingles(column: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams, and the index of each text's first.

    A text with fewer words has one n-gram of all of them; a text without words has none.
    """
    data, offsets = text_bytes(column)
    starts, ends, first = word_spans(data, offsets)
    codes, size = word_hashes(data, starts, ends), np.diff(first)
    text = np.repeat(np.arange(len(size)), size)
    hashes = window_hashes(codes, words)
    at = np.flatnonzero(text[:len(hashes)] == text[words - 1:]) if len(hashes) else np.zeros(0, np.int64)
    short = np.flatnonzero((size > 0) & (size < words))
    whole = np.array([window_hashes(codes[first[i]:first[i + 1]], int(size[i]))[0] for i in short], dtype=np.uint64)
    owner = np.concatenate([text[at], short])
    values = mixed(np.concatenate([hashes[at], whole]), 2)
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    owner, values = owner[fresh], values[fresh]
    return values, np.searchsorted(owner, np.arange(len(size) + 1))


def shortest_prefix(similarity: float = SIMILARITY, recall: float = RECALL, trees: int = TREES, depth: int = DEPTH) -> int:
    """Shorten the prefix from ``depth`` values until pairs of this similarity share one in some trie often enough."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def prefixes(values: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """A hash of each non-empty set's first ``length`` MinHash values in each trie; sets begin at ``first``."""
    values = (values >> np.uint64(32)).astype(np.uint32)
    seeds = mixed(np.arange(2 * TREES * length), 9).astype(np.uint32).reshape(TREES, length, 2)
    out, scratch = np.zeros((len(first), TREES), np.uint64), np.empty_like(values)
    for tree in range(TREES):
        path = np.full(len(first), tree, np.uint64)
        for flip, factor in seeds[tree]:
            np.bitwise_xor(values, flip, out=scratch)
            np.multiply(scratch, factor | np.uint32(1), out=scratch)
            path = mixed(path ^ np.minimum.reduceat(scratch, first).astype(np.uint64), 10)
        out[:, tree] = path
    return out.view(np.int64)


def _sketches(docs: DataFrame, text_column: str) -> DataFrame:
    """The rows of ``docs`` (``doc``) with a number, the size and digest of their n-gram set and its prefixes."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(text_column).cast("string").alias("text"))
    length = shortest_prefix()

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in bounded(batches):
            values, first = shingles(batch["text"])
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values, seed))]) for seed in (3, 4)]
            digest = np.stack([s[first[1:]] - s[first[:-1]] for s in sums], axis=1)
            size = np.diff(first)
            full = np.flatnonzero(size)
            paths = prefixes(values, first[:-1][full], length) if len(full) else np.zeros(0, np.int64)
            ends = np.concatenate([[0], np.cumsum(size > 0)]) * TREES
            yield pa.record_batch({
                "doc": batch["doc"], "row": pa.array(np.arange(number, number + batch.num_rows)),
                "digest": pa.array([x.tobytes() for x in digest], pa.binary()), "n": pa.array(size, pa.int64()),
                "paths": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(paths.ravel()))})
            number += batch.num_rows

    schema = rows.select("doc").schema.add("row", "long").add("digest", "binary").add("n", "long").add(
        "paths", ArrayType(LongType()))
    return written(rows.mapInArrow(sketch, schema), "sketches")


def sifted(frame: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows of ``frame`` whose ``column`` is in that of ``wanted``, and a few others by chance.

    The filter has a fixed size, so every task can hold it however long ``wanted`` is; the
    longer, the more others pass.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    word = F.shiftright(slot, 6)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))
    words = wanted.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return frame.withColumn("word", word).join(F.broadcast(words), "word").where(
        F.col("bits").bitwiseAND(bit) != 0).drop("word", "bits")


def packs_and_pairs(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deal sets (``row``, ``n``, ``paths``) that share a prefix with others into packs (``row``, ``pack``).

    A set goes with the prefix that most sets share, so a large group falls into few packs of
    bounded size. Also returns the distinct pairs (``a < b``) of packs that share a prefix.
    """
    leaves = sets.select("row", "n", F.explode("paths").alias("path"))
    runs = written(leaves.groupBy("path").agg(F.count("*").alias("size")).where("size > 1"), "runs")
    met = written(sifted(leaves, "path", runs).join(runs, "path"), "met")
    home = met.groupBy("row").agg(F.max(F.struct("size", "path"))["path"].alias("home"), F.max("n").alias("n"))
    parts = home.groupBy("home").agg(F.ceil(F.sum(F.col("n") + TEXT_GRAMS) / PACK_GRAMS).alias("parts"))
    pack = F.xxhash64("home", F.pmod(F.xxhash64("row"), "parts"))
    dealt = written(home.join(parts, "home").select("row", pack.alias("pack")), "dealt")
    places = met.select("row", "path").join(dealt, "row").select("path", "pack").distinct()
    pairs = places.withColumnRenamed("pack", "a").join(places.withColumnRenamed("pack", "b"), "path").where("a < b")
    return dealt, pairs.select("a", "b").distinct()


def shared_counts(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each text of ``x`` shares with each of ``y``."""
    if len(x) == len(y) == 1:
        short, long = sorted((x[0], y[0]), key=len)
        at = np.minimum(np.searchsorted(long, short), len(long) - 1)
        return np.array([[np.count_nonzero(long[at] == short)]])
    both = np.intersect1d(np.concatenate(x), np.concatenate(y))
    out = np.zeros((len(x), len(y)), np.float32)
    for start in range(0, len(both), COLUMNS):
        part = both[start:start + COLUMNS]
        sides = []
        for texts in (x, y):
            values, owner = np.concatenate(texts), np.repeat(np.arange(len(texts)), list(map(len, texts)))
            at = np.minimum(np.searchsorted(part, values), len(part) - 1)
            held = part[at] == values
            table = np.zeros((len(texts), len(part)), np.float32)
            table[owner[held], at[held]] = 1
            sides.append(table)
        out += sides[0] @ sides[1].T
    return out.astype(np.int64)


def linked(rows: np.ndarray, links: np.ndarray) -> np.ndarray:
    """The smallest row that each row reaches over the links, a symmetric table."""
    low = rows
    while True:
        least = np.minimum(low, np.where(links, low, np.iinfo(np.int64).max).min(axis=1))
        if (least == low).all():
            return low
        low = least


def verified(dealt: DataFrame, pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare all texts (``row``, ``text``) of each pair of packs and of each pack by itself.

    Returns for each text with links its row ``a``, a row ``b`` that it is connected to and
    the number ``n`` of its links there.
    """
    packs = written(sifted(texts, "row", dealt).join(dealt, "row").groupBy("pack").agg(
        F.collect_list(F.struct("row", "text")).alias("texts")), "packs")
    pairs = written(pairs, "pairs")
    sides = [packs.select(F.col("pack").alias(c), F.col("texts").alias(f"texts_{c}")) for c in "ab"]
    alone = sides[0].where(F.size("texts_a") > 1).select("texts_a", F.lit(None).cast(packs.schema["texts"].dataType).alias("texts_b"))

    def unpacked(side: pa.ListScalar) -> tuple[np.ndarray, list[np.ndarray]]:
        values, first = shingles(side.values.field("text"))
        return side.values.field("row").to_numpy(), [values[s:e] for s, e in zip(first, first[1:])]

    def links_of(a: pa.ListScalar, b: pa.ListScalar) -> np.ndarray:
        rows, x = unpacked(a)
        others, y = unpacked(b) if b.is_valid else (rows, x)
        size_x, size_y = np.array(list(map(len, x)))[:, None], np.array(list(map(len, y)))[None, :]
        if not (np.minimum(size_x, size_y) >= SIMILARITY * np.maximum(size_x, size_y)).any():
            return np.zeros((3, 0), np.int64)
        both = shared_counts(x, y)
        links = both >= SIMILARITY * (size_x + size_y - both)
        if b.is_valid:
            rows = np.concatenate([rows, others])
            links = np.block([[np.zeros((len(x), len(x)), bool), links], [links.T, np.zeros((len(y), len(y)), bool)]])
        else:
            np.fill_diagonal(links, False)
        n = links.sum(axis=1)
        return np.stack([rows, linked(rows, links), n])[:, n > 0]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch["texts_a"], batch["texts_b"]):
                yield pa.record_batch(dict(zip("abn", map(pa.array, links_of(a, b)))))

    wanted = pairs.join(sifted(sides[0], "a", pairs), "a").join(sifted(sides[1], "b", pairs), "b").select("texts_a", "texts_b").union(alone)
    return written(wanted.mapInArrow(compare, "a bigint, b bigint, n bigint"), "links")


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add ``near``, a struct on each row's group of near duplicates; all columns of ``docs`` stay.

    Two texts are linked if their sets of word 5-grams have a Jaccard similarity of 0.8 or
    more; groups are connected components. ``near.class_id`` is the group's smallest id,
    ``near.n_links`` counts all texts that the row's text is linked to (equal texts are one
    text and no links) and ``near.first`` marks one row per group.

    Texts without words, null included, form one group; repeated rows are copies of each
    other; null ids count only if a group has no other; an input column ``near`` is replaced.
    Very long texts are compared whole. A pair right at the limit is found with a chance of ``RECALL``.
    """
    ship_package(docs.sparkSession)
    sketches = _sketches(docs.drop("near"), text_column)
    texts = written(sketches.groupBy("digest").agg(
        F.min("row").alias("row"), F.min(f"doc.{id_column}").alias("low"), F.first("n").alias("n"),
        F.first("paths").alias("paths")), "texts")
    dealt, pairs = packs_and_pairs(texts.where("n > 0").select("row", "n", "paths"))
    links = verified(dealt, pairs, sketches.select("row", F.col(f"doc.{text_column}").cast("string").alias("text")))
    roots = components(links.select("a", "b"))

    counts = links.groupBy(F.col("a").alias("row")).agg(F.sum("n").alias("n_links"))
    placed = texts.join(roots.withColumnsRenamed({"a": "row", "b": "root"}), "row", "left").join(
        counts, "row", "left").select("digest", "low", F.coalesce("root", "row").alias("root"),
                                      F.coalesce("n_links", F.lit(0)).alias("n_links"))
    lowest = placed.groupBy("root").agg(F.min("low").alias("class_id"))
    placed = placed.join(lowest, "root").select("digest", "root", "class_id", "n_links")
    near = F.struct("class_id", "n_links", (F.col("row") == F.col("root")).alias("first")).alias("near")
    return sketches.select("doc", "row", "digest").join(placed, "digest").select("doc.*", near)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document and its number of verified links."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return near_duplicate_classes(docs).select("doc_id", "near.class_id", "near.n_links")
