"""Packing of documents into training sequences of a fixed length."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scanvault.llm.alignment import byte_level_tokens
from scanvault.llm.batches import bounded
from scanvault.session import new_output_dir, ship_package

LENGTH = 4096
END_ID = 2
REMEMBERED_WORDS = 800_000
#: Marks that may follow a plain word; an apostrophe may not, as it begins endings such as 's.
MARKS = ".,;:!?)"


class WordEncoder:
    """Encodes words and remembers their ids (little-endian unsigned 32-bit) in ``known``."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        suffix = json.loads(vocabulary)["model"]["end_of_word_suffix"].encode()
        ranks = {t.removesuffix(suffix) + b" " if t.endswith(suffix) else t: i for t, i in byte_level_tokens(vocabulary).items()}
        self.plain = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.is_last = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.is_last[[i for t, i in ranks.items() if t.endswith(b" ")]] = True
        self.known: dict[str, bytes] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Add new words to ``known``.

        Most are plain: Latin letters, perhaps with marks behind them. Normalizing only puts those
        in lower case, so they skip the tokenizer's slow normalizer and are encoded in one go, with a
        space for the end of a word.
        """
        plain, pieces, sizes, others = [], [], [], []
        for word in words:
            stem = word.rstrip(MARKS)
            if not stem.isalpha() or not stem.isascii() and max(stem) > "\xff":
                others.append(word)
                continue
            plain.append(word)
            pieces.append(stem)
            if len(stem) < len(word):
                pieces.append(word[len(stem):])
            sizes.append(len(pieces))
        if plain:
            ids = self.plain.encode_to_numpy(" ".join(pieces).lower() + " ")
            ends = 4 * (np.flatnonzero(self.is_last[ids])[np.array(sizes) - 1] + 1)
            data, start = ids.astype("<u4").tobytes(), 0
            for word, end in zip(plain, ends.tolist()):
                self.known[word] = data[start:end]
                start = end
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(vocabulary)


def tokenized(docs: DataFrame, vocabulary: str, end_id: int = END_ID, id_column: str = "doc_id",
              text_column: str = "text", remembered_words: int = REMEMBERED_WORDS) -> DataFrame:
    """Token ids of every text, written once: ``id``, ``ids`` (unsigned 32-bit), ``part`` and ``before``.

    ``part`` numbers the partition that wrote the row and ``before`` counts the partition's
    ids ahead of it. ``vocabulary`` is the text of a tokenizer file that drops white space, puts
    words in lower case and encodes runs of letters and of marks one by one, with a suffix for the
    end of each; so a Python worker encodes a word once and remembers its ids.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(shared.value)
        known, end = words.known, np.array([end_id], dtype="<u4").tobytes()
        part, total = TaskContext.get().partitionId(), 0
        for batch in bounded(batches, limit=1 << 20):
            texts = [(t or "").replace("\n", " ").split(" ") for t in batch["text"].to_pylist()]
            if len(known) > remembered_words:
                known.clear()
            words.learn(set().union(*texts).difference(known))
            ids = [b"".join(map(known.__getitem__, text)) + end for text in texts]
            before = list(accumulate((len(x) // 4 for x in ids), initial=total))
            total = before.pop()
            yield pa.record_batch({"id": batch["id"], "ids": pa.array(ids, pa.binary()),
                                   "part": pa.array([part] * len(ids), pa.int32()),
                                   "before": pa.array(before, pa.int64())})

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    path = new_output_dir(spark, "tokenized")
    kind = rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(encode, f"id {kind}, ids binary, part int, before bigint").write.parquet(path)
    return spark.read.parquet(path)


def pack(docs: DataFrame, vocabulary: str, length: int = LENGTH, end_id: int = END_ID,
         id_column: str = "doc_id", text_column: str = "text", remembered_words: int = REMEMBERED_WORDS) -> DataFrame:
    """Lay all documents end to end and cut the stream into sequences of ``length`` ids.

    The first pass tokenizes and counts ids per partition; the running sum of these counts
    (one number per partition) tells the second pass where each document lies in the whole
    stream. Only the last sequence can be short.

    Returns one row per piece of a document: the id, ``start`` and ``length`` within the
    document, ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence and ``ids``
    (little-endian unsigned 32-bit). Null and empty texts are the end id alone; repeated
    rows and null ids are packed like others; an empty table gives no rows.
    """
    rows = tokenized(docs, vocabulary, end_id, id_column, text_column, remembered_words)
    sums = rows.groupBy("part").agg(F.sum(F.octet_length("ids") / 4).cast("bigint").alias("n")).orderBy("part").collect()
    base = dict(zip([r.part for r in sums], accumulate([r.n for r in sums], initial=0)))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "ids"):
            row, start, size, total, place, pieces = [], [], [], [], [], []
            for i, (ids, part, before) in enumerate(zip(*(batch[c].to_pylist() for c in ("ids", "part", "before")))):
                first, n = base[part] + before, len(ids) // 4
                at = 0
                while at < n:
                    to = min(n, at + length - (first + at) % length)
                    row.append(i)
                    start.append(at)
                    size.append(to - at)
                    total.append(n)
                    place.append(first + at)
                    pieces.append(ids[4 * at:4 * to])
                    at = to
            place = np.array(place, dtype=np.int64)
            yield pa.record_batch({
                "id": batch["id"].take(pa.array(row, pa.int64())), "start": pa.array(start, pa.int64()),
                "length": pa.array(size, pa.int64()), "doc_tokens": pa.array(total, pa.int64()),
                "sequence_id": pa.array(place // length), "offset": pa.array(place % length),
                "ids": pa.array(pieces, pa.binary())})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
                                "offset bigint, ids binary").withColumnRenamed("id", id_column)


def word_vocabulary(folder: str | None = None) -> str:
    """The text of ``word_bpe_49k.json`` in the tokenizer folder (``TOKENIZER_DIR`` unless given)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens, with a checksum of its ids."""
    pieces = pack(spark.read.parquet(f"{tables}/documents.parquet"), word_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
