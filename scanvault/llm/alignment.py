"""Alignment of two tokenizers' ids over the same texts.

Both tokenizers cut a text into tokens. Where a token of each ends at the same byte, the
text is cut into groups, the smallest pieces that both can express. Tokens that overlap are
linked, and how often two ids are linked over the whole corpus tells which id of one
vocabulary stands for which of the other.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanvault.llm.batches import bounded
from scanvault.llm.components import written
from scanvault.session import ship_package

#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Neither tokenizer has a token that goes on past a word into the space after it.
WORDS = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
REMEMBERED_WORDS = 400_000
#: Text whose id pairs are counted together and looked up together.
BLOCK_BYTES = 16 << 20


def byte_level_tokens(tokenizer: str) -> dict[bytes, int]:
    """Bytes and id of every ordinary token in the text of a byte-level tokenizer file.

    Such files write visible Latin-1 characters as themselves and the other bytes, in
    order, as the characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    content = json.loads(tokenizer)
    special = {t["content"] for t in content["added_tokens"]}
    return {bytes(map(byte.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in special}


class Aligner:
    """Aligns words, each with the space before it, and remembers them."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        ranks = byte_level_tokens(byte_tokenizer)
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes_a = {i: t for t, i in ranks.items()}
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = range(self.b.get_piece_size())
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
        self.known: dict[str, tuple | None] = {}

    def learn(self, words: set[str]) -> None:
        """Align the words that are new; the piece tokenizer adds the first space by itself."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        fresh = list(words.difference(self.known))
        for word, b in zip(fresh, self.b.encode([w[1:] for w in fresh], num_threads=1)):
            self.known[word] = self.align(word.encode(), self.a.encode_ordinary(word), b)

    def align(self, text: bytes, a: list[int], b: list[int]) -> tuple[int, int, int, str, bytes] | None:
        """The sizes of both sides, the groups as text and the linked id pairs; None if any bytes differ."""
        tokens_a, tokens_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
        if b"".join(tokens_a) != text or b"".join(tokens_b) != text:
            return None
        ends_a = {end: i for i, end in enumerate(accumulate(map(len, tokens_a)), 1)}
        ends_b = {end: i for i, end in enumerate(accumulate(map(len, tokens_b)), 1)}
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            next_i, next_j = ends_a[end], ends_b[end]
            groups.append(f"{','.join(map(str, a[i:next_i]))}|{','.join(map(str, b[j:next_j]))}")
            size_a, size_b = len(tokens_a[i]), len(tokens_b[j])
            while True:
                links.append(a[i] * len(self.bytes_b) + b[j])
                if i + 1 == next_i and j + 1 == next_j:
                    break
                if size_a < size_b:
                    i += 1
                    size_a += len(tokens_a[i])
                else:
                    j += 1
                    size_b += len(tokens_b[j])
            i, j = next_i, next_j
        return len(a), len(b), len(groups), ";".join(groups), np.array(links, np.int64).tobytes()


@lru_cache(maxsize=1)
def aligner(byte_tokenizer: str, piece_model: bytes) -> Aligner:
    """One aligner for all tasks of a Python worker."""
    return Aligner(byte_tokenizer, piece_model)


def align_texts(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Token groups of every text, led by a space, and the id pairs linked in it.

    ``byte_tokenizer`` is the text of a byte-level tokenizer file and ``piece_model`` the
    content of a sentencepiece model that adds the leading space itself. Returns one row
    per input row: the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``
    (``a1,a2|b1;a3|b2,b3``), the distinct ``pairs`` (``a * size of b's vocabulary + b``) with
    their ``times`` (packed 64-bit and 32-bit integers), and the ``block`` of rows it lies in.

    Texts that are null, empty or not given back by both tokenizers byte for byte have no
    tokens. Null ids and repeated rows are kept as they are, and other columns are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast((byte_tokenizer, piece_model))

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, filled = aligner(*shared.value), 0
        block = TaskContext.get().partitionId() << 32
        for batch in bounded(batches, limit=1 << 20):
            texts = [WORDS.split(f" {t}") if t else [] for t in batch["text"].to_pylist()]
            known.learn(set().union(*texts))
            rows = []
            for words in texts:
                found = list(map(known.known.__getitem__, words))
                if not found or None in found:
                    rows.append((0, 0, 0, 0, "", b"", b""))
                    continue
                n_a, n_b, n_groups, groups, links = zip(*found)
                pairs, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
                rows.append((sum(n_a), sum(n_b), sum(n_groups), int(times.sum()), ";".join(groups), pairs.tobytes(),
                             times.astype(np.int32).tobytes()))
            names = ("n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times")
            kinds = [pa.int64()] * 4 + [pa.large_string()] + [pa.large_binary()] * 2
            yield pa.record_batch({"id": batch["id"], "block": pa.array([block] * len(rows), pa.int64()),
                                   **{n: pa.array(v, k) for n, v, k in zip(names, zip(*rows), kinds)}})
            filled += batch["text"].nbytes
            if filled > BLOCK_BYTES:
                block, filled = block + 1, 0

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(align, f"id {kind}, block bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                                  "groups string, pairs binary, times binary").withColumnRenamed("id", id_column)


def _numbers(column: pa.Array | pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All packed integers of a column and how many each row has."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), kind), np.array([len(v) for v in values], np.int64) // np.dtype(kind).itemsize


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links hold each id pair, counted per block of rows: ``block``, ``pair`` and ``n``."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "pairs", BLOCK_BYTES):
            pairs, sizes = _numbers(batch["pairs"], np.int64)
            times = _numbers(batch["times"], np.int32)[0]
            blocks = np.repeat(batch["block"].to_numpy(), sizes)
            order = np.lexsort((pairs, blocks))
            pairs, blocks = pairs[order], blocks[order]
            first = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (blocks[1:] != blocks[:-1]))[:len(pairs)])
            n = np.add.reduceat(times[order], first, dtype=np.int64) if len(first) else first
            yield pa.record_batch({"block": pa.array(blocks[first]), "pair": pa.array(pairs[first]), "n": pa.array(n)})

    counted = aligned.select("block", "pairs", "times").mapInArrow(count, "block bigint, pair bigint, n bigint")
    return counted.groupBy("block", "pair").agg(F.sum("n").alias("n"))


def link_scores(aligned: DataFrame, size_b: int, id_column: str = "doc_id") -> DataFrame:
    """Judge each text's links by the whole corpus; ``aligned`` is a written table of ``align_texts``.

    Adds ``n_best``, the links whose id pair is the most frequent one of its second id (ties
    included), and ``count_sum``, the corpus-wide counts summed over the links. A block of
    rows gets the counts of its own id pairs only, so no task holds all of them.
    """
    per_block = written(pair_counts(aligned), "pair_counts")
    counts = per_block.groupBy("pair").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("pair") % size_b))
    counts = counts.withColumn("best", F.col("n") == most)
    asked = per_block.select("block", "pair").join(counts, "pair")

    def judge(left: pa.Table, right: pa.Table) -> pa.Table:
        known = right["pair"].to_numpy()
        order = np.argsort(known)
        pairs, sizes = _numbers(left["pairs"], np.int64)
        times = _numbers(left["times"], np.int32)[0].astype(np.int64)
        at = order[np.searchsorted(known, pairs, sorter=order)]
        ends = np.cumsum(sizes)
        out = left.drop_columns(["block", "pairs", "times"])
        for name, column in (("n_best", "best"), ("count_sum", "n")):
            sums = np.concatenate([[0], np.cumsum(times * right[column].to_numpy()[at])])
            out = out.append_column(name, pa.array(sums[ends] - sums[ends - sizes], pa.int64()))
        return out

    schema = aligned.drop("block", "pairs", "times").schema.add("n_best", "long").add("count_sum", "long")
    return aligned.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(judge, schema)


def tokenizer_files(folder: str | None = None) -> tuple[str, bytes]:
    """The byte-level tokenizer and the piece model of the tokenizer folder (``TOKENIZER_DIR`` unless given)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def aligned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How two tokenizers' ids match in every document, with a digest of the token groups."""
    byte_tokenizer, piece_model = tokenizer_files()
    size_b = sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()
    aligned = align_texts(spark.read.parquet(f"{tables}/documents.parquet"), byte_tokenizer, piece_model)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    kept = written(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return link_scores(kept, size_b).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                            "groups_sha256")
