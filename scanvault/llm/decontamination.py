"""Search of a corpus for benchmark items, changed copies included.

An item with at most ``k`` edits keeps one of any ``k + 1`` pieces unchanged, so the places
where a piece occurs are all that need an exact comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanvault.llm.batches import bounded
from scanvault.llm.blocks import member
from scanvault.llm.sequences import IS_MARK, text_bytes, window_hashes, word_hashes, word_spans
from scanvault.session import ship_package

MAX_EDITS = 0.2
#: Items with fewer words count only where they stand unchanged.
EDITED_WORDS = 8
#: The most words of a piece that are looked up.
PIECE_WORDS = 8
ITEM_BYTES = 16 << 20


def words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of all texts, and the index of each text's first word."""
    data, offsets = text_bytes(pc.utf8_lower(column))
    starts, ends, first = word_spans(data, offsets, IS_MARK)
    return word_hashes(data, starts, ends), first


def distances(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each start in ``text``, its end included, the fewest word edits from ``item`` to some words from there on."""
    steps, text = np.arange(len(text) + 1), text[::-1]
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for i, word in enumerate(item[::-1], 1):
        change = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(np.concatenate([[i], change]) - steps) + steps
    return row[::-1]


def edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """The fewest word edits that turn ``item`` into some beginning of ``text``."""
    return int(distances(item, text)[0])


class Items:
    """Benchmark items and the hashes of their pieces, in order for each number of words."""

    def __init__(self, texts: list[str | None], max_edits: float):
        codes, first = words_of(pa.array(texts, pa.string()))
        self.words = [codes[a:b] for a, b in zip(first, first[1:])]
        self.size = np.diff(first)
        self.edits = np.where(self.size < EDITED_WORDS, 0, max_edits * self.size).astype(np.int64)
        widths = np.clip(self.size // (self.edits + 1), 1, PIECE_WORDS)
        self.pieces = []
        for width in np.unique(widths[self.size > 0]).tolist():
            members = np.flatnonzero((widths == width) & (self.size > 0))
            item = np.repeat(members, self.edits[members] + 1)
            place = np.concatenate([np.arange(self.edits[i] + 1) * self.size[i] // (self.edits[i] + 1) for i in members])
            keys = window_hashes(codes, width)[first[item] + place]
            order = np.argsort(keys)
            self.pieces.append((width, keys[order], item[order], place[order]))

    def candidates(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Rows (text, item, start, end) of all stretches of words where a changed item may stand."""
        found = [np.zeros((0, 3), dtype=np.int64)]
        for width, ordered, items, places in self.pieces:
            keys = window_hashes(codes, width)
            hit = np.flatnonzero(member(keys, ordered))
            low = np.searchsorted(ordered, keys[hit], "left")
            count = np.searchsorted(ordered, keys[hit], "right") - low
            piece = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            at = np.repeat(hit, count)
            found.append(np.stack([np.searchsorted(first, at, "right") - 1, items[piece], at - places[piece]], axis=1))
        text, item, start = np.unique(np.concatenate(found), axis=0).T
        low = np.maximum(start - self.edits[item], first[text])
        high = np.minimum(start + self.size[item] + 2 * self.edits[item], first[text + 1])
        fresh = np.ones(len(text) + 1, dtype=bool)  # stretches that overlap become one
        fresh[1:-1] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (low[1:] > high[:-1])
        return np.stack([text[fresh[:-1]], item[fresh[:-1]], low[fresh[:-1]], high[fresh[1:]]], axis=1)


def benchmark_matches(docs: DataFrame, items: DataFrame, max_edits: float = MAX_EDITS, id_column: str = "doc_id",
                      text_column: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Items that a text contains within ``max_edits`` word edits per word of the item.

    Case and ASCII punctuation are ignored. Unchanged pieces of an item propose places, an
    exact edit distance decides, and no item within the limit is missed. Items go to the tasks in blocks of about 16 MB, one search
    per block, so their number has no limit.

    Returns a row per text and item found: the ids, ``distance`` (the least), ``start`` (the
    word it begins at, the first of equals) and ``item_words``. Items under 8 words are found
    unchanged only; very short ones also stand in ordinary prose, which ``item_words`` lets
    callers weigh. Null and empty items and texts match nothing; repeated rows each give their
    own; very long texts are searched whole; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    wanted = items.select(F.col(item_id).alias("item"), F.col(item_text).cast("string").alias("text"))
    kind, item_kind = (f.schema[0].dataType.simpleString() for f in (rows, wanted))
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BYTES + 1

    def search(block: int) -> DataFrame:
        part = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(([r.item for r in part], [r.text for r in part]))

        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, texts = shared.value
            index = Items(texts, max_edits)
            for batch in bounded(batches):
                codes, first = words_of(batch["text"])
                best = {}
                for row, item, low, high in index.candidates(codes, first).tolist():
                    words, edits = index.words[item], index.edits[item]
                    if np.isin(codes[low:high], words).sum() < len(words) - edits:
                        continue
                    each = distances(words, codes[low:high])
                    start = int(each.argmin())
                    if each[start] <= edits:
                        here = int(each[start]), low + start
                        best[row, item] = min(best.get((row, item), here), here)
                yield pa.record_batch({
                    "id": batch["id"].take(pa.array([r for r, _ in best], pa.int64())),
                    "item": pa.array([names[i] for _, i in best], schema_item),
                    "distance": pa.array([d for d, _ in best.values()], pa.int32()),
                    "start": pa.array([s - int(first[r]) for (r, _), (_, s) in best.items()], pa.int64()),
                    "item_words": pa.array([len(index.words[i]) for _, i in best], pa.int32())})

        return rows.mapInArrow(find, f"id {kind}, item {item_kind}, distance int, start bigint, item_words int")

    schema_item = pa.string() if item_kind == "string" else pa.int32() if item_kind == "int" else pa.int64()
    found = search(0)
    for block in range(1, blocks):
        found = found.union(search(block))
    return found.withColumnsRenamed({"id": id_column, "item": item_id})


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each benchmark item found in a document, with its edit distance and place."""
    return benchmark_matches(spark.read.parquet(f"{tables}/documents.parquet"),
                             spark.read.parquet(f"{tables}/benchmark.parquet"))
