"""Quality rules on repetition within a text, from the suffix array of its words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanvault.llm.batches import bounded
from scanvault.llm.sequences import covered, mixed, text_bytes, window_hashes, word_hashes, word_spans
from scanvault.session import ship_package

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SPAN_WORDS = 8
MAX_COVERED = 0.3
MAX_LONGEST = 200

IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def longest_repeats(codes: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run from there that also starts elsewhere.

    Suffixes are ranked by their first 1, 2, 4, ... codes until all ranks differ, which gives
    the suffix array. The common prefix of neighbours in it follows from the same ranks, and
    the longer one of a suffix's two neighbours is its longest repeat.
    """
    n = len(codes)
    if n < 2:
        return np.zeros(n, dtype=np.int64)
    distinct, rank = np.unique(codes, return_inverse=True)
    ranks, width, found = [rank.astype(np.int32)], 1, len(distinct)
    while found < n:
        after = np.zeros(n, dtype=np.int64)
        after[:max(0, n - width)] = ranks[-1][width:] + np.int64(1)
        distinct, rank = np.unique(ranks[-1] * np.int64(n + 1) + after, return_inverse=True)
        found, width = len(distinct), 2 * width
        ranks.append(rank.astype(np.int32))
    order = np.argsort(ranks[-1])
    left, right = order[:-1], order[1:]
    common = np.zeros(n - 1, dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = left + common, right + common
        inside = np.maximum(a, b) < n
        same = np.zeros(n - 1, dtype=bool)
        same[inside] = ranks[level][a[inside]] == ranks[level][b[inside]]
        common[same] += 1 << level
    longest = np.zeros(n, dtype=np.int64)
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[first[1:]] - sums[first[:-1]]


def measure(column: pa.Array, span_words: int = SPAN_WORDS) -> dict[str, np.ndarray]:
    """Counts of each text: words, characters, symbols, repeated lines and repeated spans."""
    data, offsets = text_bytes(column)
    starts, ends, first = word_spans(data, offsets)
    size = np.diff(first)
    text = np.repeat(np.arange(len(size)), size)
    codes = word_hashes(data, starts, ends) ^ mixed(text, 1)

    hashes = window_hashes(codes, 3)
    at = np.flatnonzero(text[:len(hashes)] == text[2:]) if len(hashes) else np.zeros(0, np.int64)
    _, inverse, counts = np.unique(hashes[at], return_inverse=True, return_counts=True)
    triples = covered(at[counts[inverse] > 1], 3, len(codes))

    longest = longest_repeats(codes)
    spans = np.flatnonzero(longest >= span_words)
    step = np.bincount(spans, minlength=len(codes) + 1) - np.bincount(spans + longest[spans], minlength=len(codes) + 1)
    most = np.zeros(len(size), dtype=np.int64)
    np.maximum.at(most, text, longest)

    spaces = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    lines = []
    for value in column.to_pylist():
        full = [x for x in (value or "").split("\n") if x.strip(" \t\v\f\r")]
        lines.append(len(full) - len(set(full)))
    return {
        "n_words": size, "word_chars": _per_text(~spaces & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _per_text(IS_SYMBOL[data], offsets), "n_dup_lines": np.array(lines, dtype=np.int64),
        "n_repeat_words": _per_text(triples, first), "n_covered": _per_text(np.cumsum(step[:-1]) > 0, first),
        "longest_repeat": most,
    }


def repetition_rules(docs: DataFrame, span_words: int = SPAN_WORDS, max_covered: float = MAX_COVERED,
                     max_longest: int = MAX_LONGEST, text_column: str = "text") -> DataFrame:
    """Add the counts of each text and whether it is ``kept``; all columns of ``docs`` stay.

    ``base_failed`` marks texts of under 50 words or with over half of their words in 3-word
    windows that occur twice. Others are kept unless repeats of ``span_words`` words or more
    cover over ``max_covered`` of the text, or one repeat has over ``max_longest`` words.
    The counts come as one struct column ``repetition``, which takes the place of an input
    column of that name. Null and blank texts have no words and fail; rows are judged one by
    one, so repeated rows and null ids get the same verdict; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered", "longest_repeat"]
    rows = docs.drop("repetition").select(F.struct("*").alias("row"), F.col(text_column).cast("string").alias("text"))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            found = measure(batch["text"], span_words)
            yield pa.record_batch({"row": batch["row"]} | {c: pa.array(found[c], pa.int64()) for c in names})

    out = rows.mapInArrow(judge, rows.select("row").schema.add("n_words", "long").add("word_chars", "long")
                          .add("n_symbols", "long").add("n_dup_lines", "long").add("n_repeat_words", "long")
                          .add("n_covered", "long").add("longest_repeat", "long"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    good = (F.col("n_covered") <= max_covered * F.col("n_words")) & (F.col("longest_repeat") <= max_longest)
    return out.select("row.*", F.struct(*names, failed.alias("base_failed"), (~failed & good).alias("kept"))
                      .alias("repetition"))


def repetition_report(spark: SparkSession, tables: str) -> DataFrame:
    """The repetition counts and the verdict of every document."""
    judged = repetition_rules(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    return judged.select("doc_id", "repetition.n_words", "repetition.word_chars", "repetition.n_symbols",
                         "repetition.n_dup_lines", "repetition.n_repeat_words", "repetition.base_failed",
                         "repetition.kept", "repetition.n_covered", "repetition.longest_repeat")
