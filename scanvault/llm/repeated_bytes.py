"""Removal of byte strings that occur more than once in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanvault.llm.blocks import PACKED, buckets_for, distinct, gaps, into_blocks, marked, member, packed, shared_marks
from scanvault.llm.sequences import BYTE_CODES, covered, mixed, text_bytes, window_hashes
from scanvault.session import ship_package

WIDTH = 200
BLOCK_BYTES = 4 << 20


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or largest of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[:len(values) - (width - size)], values[width - size:])


def _whole(offsets: np.ndarray, width: int) -> np.ndarray:
    """For each place where ``width`` bytes start: whether they end within the same text."""
    n = max(0, int(offsets[-1]) - width + 1)
    return np.repeat(offsets[1:], np.diff(offsets))[:n] - np.arange(n) >= width


def anchors(codes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of half-width strings, chosen so that equal strings of ``width`` share one.

    A string of ``width`` within a text chooses the least hash that starts and ends in it;
    equal strings thus choose alike, whatever stands around them, and few places are chosen.
    """
    half = width // 2
    hashes = mixed(window_hashes(codes, half))
    near = width - half + 1
    if len(hashes) < near:
        return np.zeros(0, np.int64), hashes[:0]
    least = np.where(_whole(offsets, width), _slide(hashes, near, np.minimum), np.uint64(0))
    edge = np.zeros(near - 1, dtype=np.uint64)
    at = np.flatnonzero(hashes == _slide(np.concatenate([edge, least, edge]), near, np.maximum))
    return at, hashes[at]


def _repeated(own: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Which hashes of a block occur in other blocks or twice in this one."""
    ordered = np.sort(own)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return member(own, np.sort(np.concatenate([marked(distinct(own), answers), twice])))


def _candidates(codes: np.ndarray, offsets: np.ndarray, answers: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of strings within texts that hold a repeated anchor."""
    at, hashes = anchors(codes, offsets, width)
    at = at[_repeated(hashes, answers)]
    reach = width - width // 2
    whole = _whole(offsets, width)
    near = covered(at, reach + 1, len(codes) + reach + 1)[reach:reach + len(whole)]
    starts = np.flatnonzero(near & whole)
    return starts, window_hashes(codes, width)[starts]


def remove_repeated_bytes(docs: DataFrame, width: int = WIDTH, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Drop every byte covered by a string of ``width`` bytes that also starts elsewhere.

    Two rounds of counting over the whole corpus: the first finds repeated anchors (about one
    place in fifty), the second compares the full strings around these. Strings are judged on
    the input, so all occurrences go, the first one included.

    Returns one row per input row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    removed) and ``kept``, the other bytes, which need not be valid UTF-8. Null texts are
    empty; texts shorter than ``width`` stay whole; repeated rows remove each other; null ids
    are kept; other columns are ignored; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    blocks, _, total = into_blocks(rows, "text", BLOCK_BYTES)
    few, many = buckets_for(total // 40), buckets_for(total // 2)

    def send_anchors(key: tuple, table: pa.Table) -> pa.Table:
        data, offsets = text_bytes(table["text"])
        return packed(distinct(anchors(BYTE_CODES[data], offsets, width)[1]), key[0].as_py(), few, gaps)

    def send_strings(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        data, offsets = text_bytes(table["text"])
        _, hashes = _candidates(BYTE_CODES[data], offsets, answers, width)
        return packed(distinct(hashes), key[0].as_py(), many, gaps)

    def strip(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        data, offsets = text_bytes(table["text"])
        of_strings = answers["strings"]
        starts, hashes = _candidates(BYTE_CODES[data], offsets, answers.filter(pc.invert(of_strings)), width)
        gone = covered(starts[_repeated(hashes, answers.filter(of_strings))], width, len(data))
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = offsets[:-1][np.diff(offsets) > 0]
        begins[inner] = gone[inner]
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
        sums = [np.concatenate([[0], np.cumsum(x)]) for x in (gone, begins)]
        removed, spans = (pa.array(s[offsets[1:]] - s[offsets[:-1]], pa.int64()) for s in sums)
        return pa.table({"id": table["id"], "n_bytes": pa.array(np.diff(offsets), pa.int64()), "n_removed": removed,
                         "n_spans": spans, "kept": pa.array(kept, pa.binary())})

    known = shared_marks(blocks.groupBy("_block").applyInArrow(send_anchors, PACKED))
    strings = blocks.groupBy("_block").cogroup(known.groupBy("_block")).applyInArrow(send_strings, PACKED)
    answers = known.withColumn("strings", F.lit(False)).unionAll(shared_marks(strings).withColumn("strings", F.lit(True)))
    kind = rows.schema["id"].dataType.simpleString()
    return blocks.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(
        strip, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary",
    ).withColumnRenamed("id", id_column)


def repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """Digest of all documents without their repeated 200-byte strings."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
