"""Finding what repeats across a corpus without shuffling a row per occurrence.

Rows are dealt into blocks of bounded text size. A block sends each distinct hash once,
packed and sorted, to the bucket that owns the hash's range; a bucket answers each block
with those of its hashes that other blocks sent too. A hash that occurs a billion times
therefore costs one entry per block, and nothing is gathered by key on one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 16 << 20
BUCKET_HASHES = 2 << 20


def into_blocks(docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int, int]:
    """Deal rows evenly into blocks of about ``block_bytes`` of text.

    Adds ``_block`` and returns the frame, the number of blocks and the bytes of all text.
    Rows are dealt by their place in the input, so copies of a row spread over the blocks.
    """
    total = docs.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0
    n = int(total // block_bytes) + 1
    place = F.xxhash64(F.monotonically_increasing_id())
    return docs.withColumn("_block", F.pmod(place, F.lit(n)).cast("int")).repartition(n, "_block"), n, total


def buckets_for(entries: int) -> int:
    """How many buckets keep about ``BUCKET_HASHES`` hashes each."""
    return int(entries // BUCKET_HASHES) + 1


def packed(hashes: np.ndarray, block: int, buckets: int,
           write: Callable[[np.ndarray], bytes] = np.ndarray.tobytes) -> pa.Table:
    """Rows (bucket, block, hashes) of sorted distinct hashes, cut by hash range."""
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], dtype=np.uint64)
    cuts = np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])
    full = np.flatnonzero(np.diff(cuts))
    return pa.table({
        "_bucket": pa.array(full, pa.int32()),
        "_block": pa.array(np.full(len(full), block), pa.int32()),
        "hashes": pa.array([write(hashes[cuts[i]:cuts[i + 1]]) for i in full], pa.binary()),
    })


PACKED = "_bucket int, _block int, hashes binary"


def unpacked(values: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(v.as_py() for v in values), dtype=np.uint64)


def _shared(table: pa.Table) -> pa.Table:
    """The answer of one bucket: for each block, its hashes that another block has as well."""
    sent = [np.frombuffer(v.as_py(), np.uint64) for v in table["hashes"]]
    every = np.sort(np.concatenate(sent))
    repeated = distinct(every[1:][every[1:] == every[:-1]])
    answers = [x[member(x, repeated)] for x in sent]
    some = [i for i, x in enumerate(answers) if len(x)]
    return pa.table({
        "_block": pa.array(table["_block"].to_numpy()[some], pa.int32()),
        "shared": pa.array([answers[i].tobytes() for i in some], pa.binary()),
    })


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order, by sorting, which is far faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = values[1:] != values[:-1]
    return values[fresh]


def member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which hashes occur in the ordered array.

    A table of the leading bits in use rules out most others, so that few are searched for.
    """
    found = np.zeros(len(values), dtype=bool)
    if len(ordered):
        bits = min(24, len(ordered).bit_length() + 3)
        used = np.zeros(1 << bits, dtype=bool)
        used[ordered >> np.uint64(64 - bits)] = True
        some = np.flatnonzero(used[values >> np.uint64(64 - bits)])
        at = np.searchsorted(ordered, values[some])
        found[some] = ordered[np.minimum(at, len(ordered) - 1)] == values[some]
    return found


def shared_hashes(sent: DataFrame) -> DataFrame:
    """Rows (_block, shared) with the packed hashes that occur in more than one block."""
    return sent.groupBy("_bucket").applyInArrow(_shared, "_block int, shared binary")


def gaps(ordered: np.ndarray) -> bytes:
    """Sorted hashes as differences, all lowest bytes first: the high bytes are zeros, which shuffles compress."""
    return np.diff(ordered, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def from_gaps(data: bytes) -> np.ndarray:
    """The sorted hashes that ``gaps`` wrote."""
    lanes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(lanes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _marks(table: pa.Table) -> pa.Table:
    """The answer of one bucket: for each block, a bit per hash that says whether another block has it."""
    sent = [from_gaps(v.as_py()) for v in table["hashes"]]
    every = np.sort(np.concatenate(sent))
    repeated = distinct(every[1:][every[1:] == every[:-1]])
    return pa.table({
        "_block": table["_block"], "_bucket": table["_bucket"],
        "n": pa.array([len(x) for x in sent], pa.int32()),
        "marks": pa.array([np.packbits(member(x, repeated)).tobytes() for x in sent], pa.binary()),
    })


def shared_marks(sent: DataFrame) -> DataFrame:
    """Rows (_block, _bucket, n, marks) that mark which hashes, packed with ``gaps``, occur in more than one block.

    A bit takes a 64th of a hash, but ``marked`` needs the same distinct hashes again. These must
    not depend on the order of a block's rows, which can differ each time the block is read.
    """
    return sent.groupBy("_bucket").applyInArrow(_marks, "_block int, _bucket int, n int, marks binary")


def marked(hashes: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Those of a block's sorted distinct hashes that other blocks sent too."""
    rows = sorted(zip(*(answers[c].to_pylist() for c in ("_bucket", "n", "marks"))))
    bits = [np.unpackbits(np.frombuffer(marks, np.uint8), count=n) for _, n, marks in rows]
    return hashes[np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool)]
