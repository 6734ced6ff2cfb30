"""Catalog versions: successive syncs into buckets, and the history they leave."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanvault.operators import feeds, merge
from scanvault.plans import RUN_CLOCK
from scanvault.schemas import PATIENT_CATALOG, SERIES_CATALOG, STUDY_CATALOG
from scanvault.sources.buckets import BucketedVersions
from scanvault.sources.tables import Tables, write_version

#: Table name in the history -> key column and schema of its catalog.
CATALOGS = {"patient": ("patient_id", PATIENT_CATALOG), "study": ("studyinstanceuid", STUDY_CATALOG),
            "series": ("seriesinstanceuid", SERIES_CATALOG)}


def catalog_versions(spark: SparkSession, state: str, buckets: int = 16) -> dict[str, BucketedVersions]:
    """The versions of the three catalogs under ``state``."""
    return {name: BucketedVersions(spark, f"{state}/{name}", key, schema, buckets)
            for name, (key, schema) in CATALOGS.items()}


def incremental_catalog_sync(spark: SparkSession, tables_dir: str, state: str, now=RUN_CLOCK,
                             allow: Iterable[str] = feeds.DEFAULT_ALLOW, buckets: int = 16) -> dict[str, BucketedVersions]:
    """Fold the feeds into the next version of all three catalogs, rewriting only the buckets they touch.

    Version 0 holds the catalogs of ``tables_dir`` and is written by the first run. A run that
    was interrupted left whole versions of some catalogs, and the next run goes on from those.
    """
    t = Tables(spark, tables_dir)
    kept = catalog_versions(spark, state, buckets)
    for name, versions in kept.items():
        versions.start(getattr(t, f"{name}_catalog"))
    version = 1 + max(versions.versions()[-1] for versions in kept.values())

    taken = f"{state}/taken/{version:012d}-{uuid.uuid4().hex}"

    patients = write_version(feeds.kept_patients(t.patient_feed, allow), f"{taken}/patient")
    kept["patient"].change(version, patients, lambda current: merge.upsert_patients(current, patients, now))
    studies = write_version(feeds.kept_studies(t.study_feed, kept["patient"].read()), f"{taken}/study")
    kept["study"].change(version, studies, lambda current: merge.upsert_studies(current, studies, now))
    series = write_version(feeds.kept_series(t.series_feed, kept["study"].read()), f"{taken}/series")
    every = kept["series"].read()
    kept["series"].change(version, series, lambda current: merge.assign_series_ids(
        merge.upsert_series(current, series, now), every))
    return kept


def catalog_version_history(spark: SparkSession, state: str) -> DataFrame:
    """What each catalog version under ``state`` changed: one row per table, version and changed key.

    A version that changed nothing, as the first one, has a single row without a key.
    ``version_rows`` counts all rows of the table in that version.
    """
    parts = []
    for name, versions in catalog_versions(spark, state).items():
        for version in versions.versions():
            rows = versions.read(version).count()
            one = spark.createDataFrame([(name, version, rows)], "table_name STRING, version INT, version_rows BIGINT")
            parts.append(one.join(versions.changed_keys(version), F.lit(True), "left").select(
                "table_name", "version", "row_key", "change", "version_rows"))
    return reduce(DataFrame.unionByName, parts)
