"""Archive jobs: plan per-patient archives by series count, check the archive folder,
list superseded archives and re-file images into organized layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanvault.functions.dicom import ARCHIVE_DELIMITER
from scanvault.operators import archives, catalog, layout, storage
from scanvault.sources.tables import Tables


def _plan(t: Tables, root: str, delimiter: str) -> DataFrame:
    complete = catalog.complete_patients(
        catalog.download_progress(t.patient_catalog, t.study_catalog, t.series_catalog))
    return archives.plan_archives(complete, t.archive_files, root, delimiter)


def archive_plan(spark: SparkSession, tables_dir: str, root: str = archives.DEFAULT_ARCHIVE_ROOT,
                 delimiter: str = ARCHIVE_DELIMITER) -> DataFrame:
    """Archives still to write: one per complete patient unless it already exists."""
    return _plan(Tables(spark, tables_dir), root, delimiter)


def archive_build_manifest(spark: SparkSession, tables_dir: str,
                           root: str = archives.DEFAULT_ARCHIVE_ROOT,
                           delimiter: str = ARCHIVE_DELIMITER,
                           download_root: str = storage.DEFAULT_DOWNLOAD_ROOT) -> DataFrame:
    """Members and bytes of each planned archive, from the download tree listing."""
    t = Tables(spark, tables_dir)
    plan = _plan(t, root, delimiter)
    return archives.archive_manifest(plan, archives.archive_members(plan, t.stored_files,
                                                                    download_root))


def superseded_archives(spark: SparkSession, tables_dir: str,
                        delimiter: str = ARCHIVE_DELIMITER) -> DataFrame:
    """Archives replaced by a newer archive of the same patient."""
    return archives.superseded_archives(Tables(spark, tables_dir).archive_files, delimiter)


def archive_listing_check(spark: SparkSession, tables_dir: str,
                          delimiter: str = ARCHIVE_DELIMITER) -> DataFrame:
    """Each archive folder file classified as archive, unknown patient or stray."""
    t = Tables(spark, tables_dir)
    return archives.classify_listing(t.archive_files, t.patient_catalog, delimiter)


def organize_plan(spark: SparkSession, tables_dir: str,
                  root: str = layout.DEFAULT_ORGANIZED_ROOT) -> DataFrame:
    """Organized-layout action per readable image file."""
    t = Tables(spark, tables_dir)
    return layout.plan_organize(t.stored_files, t.organized_files, root)


def reorganize_plan(spark: SparkSession, tables_dir: str,
                    root: str = layout.DEFAULT_REORGANIZED_ROOT) -> DataFrame:
    """Reorganized-layout action per readable image file."""
    t = Tables(spark, tables_dir)
    return layout.plan_reorganize(t.stored_files, t.organized_files, root)


def layout_clashes(spark: SparkSession, tables_dir: str,
                   root: str = layout.DEFAULT_ORGANIZED_ROOT) -> DataFrame:
    """Organized destinations already taken or wanted by several sources."""
    t = Tables(spark, tables_dir)
    return layout.layout_clashes(t.stored_files, t.organized_files, root)


def organized_source_cleanup(spark: SparkSession, tables_dir: str, root: str = layout.DEFAULT_ORGANIZED_ROOT) -> DataFrame:
    """Downloads that were re-filed by copying, and whether the copy is verified.

    Verified sources can be removed to free their space. This job only lists them: files
    that no job of the same run has made are removed by the operator.
    """
    t = Tables(spark, tables_dir)
    return layout.verified_copies(t.stored_files, t.organized_files, root)
