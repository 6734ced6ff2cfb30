"""Readers and writers of the archive tables stored as Parquet.

A table lives at ``<folder>/<name>.parquet`` (a file or a folder of part files). Reads
use the declared schemas, so column pruning and filter pushdown reach the scan and a
stream can be started on the same folder. Writes never touch an input: each new
version goes to a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanvault.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, path: str | None = None) -> DataFrame:
    """Scan one archive table by name with its declared schema.

    ``path`` reads that table from elsewhere, for example a catalog version a job
    has just written.
    """
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path or table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).series_catalog``.

    ``overrides`` maps table names to other paths or to DataFrames, so jobs can be chained:
    the next job reads the version the previous one wrote. Every job takes a ``Tables``
    wherever it takes a folder.
    """

    def __init__(self, spark: SparkSession, folder: str | Tables, overrides: dict | None = None):
        self.spark = spark
        self.folder = folder.folder if isinstance(folder, Tables) else folder
        self.overrides = {**(folder.overrides if isinstance(folder, Tables) else {}), **(overrides or {})}

    def replaced(self, **tables: str | DataFrame) -> Tables:
        """The same tables, but for the given ones."""
        return Tables(self.spark, self, tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "folder", "overrides"):
            raise AttributeError(name)
        other = self.overrides.get(name)
        return other if isinstance(other, DataFrame) else read_table(self.spark, self.folder, name, other)


def write_version(df: DataFrame, path: str, sort_by: tuple[str, ...] = ()) -> DataFrame:
    """Write one table version to ``path`` (a fresh folder) and return it read back.

    Reading the written files back cuts the lineage, so later steps start from the
    stored version rather than recomputing the plan that made it. ``sort_by`` sorts
    rows inside each task (no shuffle), so Parquet min/max statistics let later
    lookups on those columns skip row groups.
    """
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
