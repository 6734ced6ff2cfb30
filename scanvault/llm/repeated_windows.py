"""Removal of word passages that occur more than once in a corpus."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanvault.llm.blocks import PACKED, buckets_for, distinct, into_blocks, member, packed, shared_hashes, unpacked
from scanvault.llm.sequences import covered, text_bytes, window_hashes, word_hashes, word_spans
from scanvault.session import ship_package

WIDTH = 35


def _windows(column: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows within texts, the first word of each, and each text's first word."""
    data, offsets = text_bytes(column)
    starts, ends, first = word_spans(data, offsets)
    hashes = window_hashes(word_hashes(data, starts, ends), width)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(starts))
    at = np.flatnonzero(left[:len(hashes)] >= width)
    return hashes[at], at, first


def remove_repeated_windows(docs: DataFrame, width: int = WIDTH, id_column: str = "doc_id",
                            text_column: str = "text") -> DataFrame:
    """Drop every word covered by a window of ``width`` words that also starts elsewhere.

    Every window gets a Rabin-Karp hash; hashes are counted over the whole corpus and
    overlapping repeated windows merge into the longest intervals, which are removed.
    Windows are judged on the input, so all occurrences go, the first one included.

    Returns one row per input row: the id, ``n_words``, ``n_removed`` and ``kept_text`` (the
    kept words joined by one space). Null and blank texts have no words and an empty
    ``kept_text``; texts shorter than a window stay whole; repeated rows remove each other;
    null ids are kept as they are; other columns are ignored; an empty table gives no rows.
    Two different windows share a 64-bit hash with probability of about 2**-60.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    blocks, _, total = into_blocks(rows, "text")
    buckets = buckets_for(total // 6)

    def send(key: tuple, table: pa.Table) -> pa.Table:
        hashes, _, _ = _windows(table["text"], width)
        return packed(distinct(hashes), key[0].as_py(), buckets)

    def strip(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        hashes, at, first = _windows(table["text"], width)
        ordered = np.sort(hashes)
        repeated = np.sort(np.concatenate([unpacked(answers["shared"]), ordered[1:][ordered[1:] == ordered[:-1]]]))
        gone = covered(at[member(hashes, repeated)], width, int(first[-1]))
        kept, removed = [], []
        for i, text in enumerate(table["text"]):
            keep = ~gone[first[i]:first[i + 1]]
            words = (text.as_py() or "").encode().split()
            kept.append(b" ".join(compress(words, keep.tolist())).decode())
            removed.append(len(keep) - int(keep.sum()))
        return pa.table({"id": table["id"], "n_words": pa.array(np.diff(first), pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.string())})

    answers = shared_hashes(blocks.groupBy("_block").applyInArrow(send, PACKED))
    kind = rows.schema["id"].dataType.simpleString()
    return blocks.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(
        strip, f"id {kind}, n_words bigint, n_removed bigint, kept_text string",
    ).withColumnRenamed("id", id_column)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Digest of all documents without their repeated 35-word passages.

    Columns: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words).
    """
    kept = remove_repeated_windows(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
