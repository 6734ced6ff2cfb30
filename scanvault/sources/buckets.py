"""Versions of a large keyed table that share whatever they have in common.

Rows are dealt into buckets by a hash of their key, each bucket in a folder of its own. A
version is a manifest: one row per bucket that says where its rows lie. A change reads and
writes only the buckets of the keys it touches, and the new manifest names the old folders
for the rest, so a small batch costs little however large the table is.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scanvault.sources import filesystem
from scanvault.streaming.versions import VersionStore

MANIFEST = "bucket INT, path STRING"


class BucketedVersions:
    """All versions of one table under ``base``; choose ``buckets`` so that one fits a task.

    The number of buckets is fixed by the first version and read from it afterwards.
    Versions are written once: a repeated write of the same version changes nothing, and
    one that was interrupted left no manifest and does not count.
    """

    def __init__(self, spark: SparkSession, base: str, key: str, schema: StructType, buckets: int = 16):
        self.spark, self.base, self.key, self.schema = spark, base.rstrip("/"), key, schema
        self.manifests = VersionStore(spark, self.base)
        first = self.manifests.committed("buckets")
        self.buckets = spark.read.parquet(first[0]).first()["buckets"] if first else buckets

    def bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def versions(self) -> list[int]:
        return sorted(self.manifests.committed("manifest"))

    def manifest(self, version: int | None = None) -> dict[int, str]:
        """The folder of each bucket that has rows; in the newest version unless given."""
        committed = self.manifests.committed("manifest")
        if not committed:
            return {}
        rows = self.spark.read.schema(MANIFEST).parquet(committed[max(committed) if version is None else version])
        return {r["bucket"]: r["path"] for r in rows.collect()}

    def read(self, version: int | None = None, only: Iterable[int] | None = None) -> DataFrame:
        """The rows of a version, or those of some of its buckets."""
        places = self.manifest(version)
        chosen = places if only is None else places.keys() & set(only)
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[places[b] for b in sorted(chosen)])

    def _name(self, version: int, places: dict[int, str]) -> None:
        entries = self.spark.createDataFrame(sorted(places.items()), MANIFEST)
        self.manifests.write(entries.coalesce(1), "manifest", version)

    def _commit(self, rows: DataFrame, version: int, rest: dict[int, str]) -> None:
        folder = f"{self.base}/data/{version:012d}-{uuid.uuid4().hex}"
        dealt = rows.select(*self.schema.fieldNames(), self.bucket().alias("bucket")).repartition("bucket")
        dealt.write.partitionBy("bucket").parquet(folder)
        names = [n for n in filesystem.list_names(self.spark, folder) if n.startswith("bucket=")]
        self._name(version, {**rest, **{int(n.removeprefix("bucket=")): f"{folder}/{n}" for n in names}})

    def start(self, rows: DataFrame) -> None:
        """Write version 0, unless there is one."""
        if not self.versions():
            self.manifests.write(self.spark.createDataFrame([(self.buckets,)], "buckets INT"), "buckets", 0)
            self._commit(rows, 0, {})

    def change(self, version: int, touched: DataFrame, upsert: Callable[[DataFrame], DataFrame]) -> None:
        """Write ``version`` from the one before it.

        ``touched`` has the keys that change, new ones included. ``upsert`` gets the current
        rows of their buckets and returns the next ones.
        """
        if version in self.versions():
            return
        before = max(v for v in self.versions() if v < version)
        places = self.manifest(before)
        only = [r[0] for r in touched.select(self.bucket()).distinct().collect()]
        rest = {b: place for b, place in places.items() if b not in only}
        if only:
            self._commit(upsert(self.read(before, only)), version, rest)
        else:
            self._name(version, places)

    def changed_keys(self, version: int) -> DataFrame:
        """Keys that a version inserted or updated (``row_key``, ``change``); only rewritten buckets are compared.

        A key is updated if any column of its rows differs, null and empty text included. Rows are
        compared by 96 bits of hashes, so that wide tables need not be shuffled whole.
        """
        earlier = [v for v in self.versions() if v < version]
        if not earlier:
            return self.spark.createDataFrame([], "row_key STRING, change STRING")
        now, before = self.manifest(version), self.manifest(max(earlier))
        only = [b for b in now if now[b] != before.get(b)]
        columns = [c for name in self.schema.fieldNames() for c in (F.col(name), F.col(name).isNull())]

        def digests(rows: DataFrame, known: bool) -> DataFrame:
            return rows.filter(F.col(self.key).isNotNull()).select(
                F.col(self.key).alias("row_key"), F.xxhash64(*columns).alias("a"), F.hash(*columns).alias("b"), F.lit(known).alias("known"))

        both = digests(self.read(version, only), False).union(digests(self.read(max(earlier), only), True))
        rows = both.repartition("row_key").groupBy("row_key", "a", "b").agg(F.bool_or("known").alias("known"))
        keys = rows.groupBy("row_key").agg(F.bool_and("known").alias("same"), F.bool_or("known").alias("known"))
        return keys.filter(~F.col("same")).select(
            "row_key", F.when(F.col("known"), F.lit("updated")).otherwise(F.lit("inserted")).alias("change"))
