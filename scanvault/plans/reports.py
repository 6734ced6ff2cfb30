"""Catalog reports and maintenance jobs: progress, archive candidates, inventory,
StudyID diagnosis, constraint checks, cascading deletes and change listings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from scanvault.operators import catalog
from scanvault.plans import RUN_CLOCK
from scanvault.session import new_output_dir
from scanvault.sources import csv
from scanvault.sources.tables import Tables, write_version


def _levels(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return t.patient_catalog, t.study_catalog, t.series_catalog


def catalog_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per series with its study and patient."""
    return catalog.hierarchy(*_levels(spark, tables_dir))


def download_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient: total series, downloaded series and exact percentage downloaded."""
    return catalog.download_progress(*_levels(spark, tables_dir))


def complete_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients all of whose catalogued series are downloaded: archive candidates."""
    return catalog.complete_patients(catalog.download_progress(*_levels(spark, tables_dir)))


def blocking_series_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series still blocking each incomplete patient's archive, by status."""
    return catalog.blocking_series_per_patient(*_levels(spark, tables_dir))


def catalog_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole catalog flattened to one row per patient, study and series."""
    return catalog.inventory(*_levels(spark, tables_dir))


def inventory_export(spark: SparkSession, tables_dir: str, now=RUN_CLOCK, folder: str | None = None,
                     cap: int | None = None) -> DataFrame:
    """Publish the ordered inventory as ``folder/dicom_inventory_<now>.csv``.

    Rows are ordered by patient, study UID and series UID (NULLs first), then series
    id; all are kept unless ``cap`` asks for the first so many. A capped snapshot is
    one file, written under a staging name and renamed, so it is complete once
    visible; an uncapped one is a folder of part files written in parallel. With no
    rows nothing is written and the last snapshot stays. Older snapshots are left in
    place; ``csv.older_snapshots`` lists them for the operator to retire.
    """
    inv = catalog.first_inventory_rows(catalog.inventory(*_levels(spark, tables_dir)), cap)
    target = folder or new_output_dir(spark, "inventory")
    if cap is None:
        if not inv.isEmpty():
            csv.write_csv(inv, f"{target}/{csv.inventory_snapshot_name(now)}")
    else:
        csv.publish_snapshot(inv, target, now)
    return inv


def study_id_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each StudyID occurs among catalogued studies, most frequent first."""
    return catalog.study_id_counts(Tables(spark, tables_dir).study_catalog)


def reused_study_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """StudyIDs shared by several studies, with the patients and UIDs they span."""
    return catalog.reused_study_ids(Tables(spark, tables_dir).study_catalog)


def studies_extract_export(spark: SparkSession, tables_dir: str,
                           path: str | None = None) -> DataFrame:
    """Write the five-column studies extract of the catalog as CSV and return its rows.

    The returned rows carry the catalog values unchanged; the CSV holds the same rows
    in text form (NULL and '' are both an empty field there, and datetimes keep
    whole seconds).
    """
    extract = csv.studies_extract(Tables(spark, tables_dir).study_catalog)
    target = path or new_output_dir(spark, "studies_extract") + ".csv"
    csv.write_csv(extract, target)
    return extract


def study_id_diagnosis(spark: SparkSession, tables_dir: str, extract: str | None = None,
                       counts_path: str | None = None) -> DataFrame:
    """Count StudyIDs of the studies CSV extract and write the counts CSV.

    Without ``extract``, the extract is first produced by the study sync over the
    tables' study feed. The CSV is read with a declared schema, so IDs stay text.
    """
    if extract is None:
        base = new_output_dir(spark, "study_id_diagnosis")
        extract = f"{base}/studies.csv"
        from scanvault.plans.catalog_sync import study_catalog_sync
        study_catalog_sync(spark, tables_dir, out=f"{base}/study_catalog", extract=extract)
        counts_path = counts_path or f"{base}/study_id_counts.csv"
    rows = csv.read_csv(spark, extract, csv.STUDIES_EXTRACT)
    counts = catalog.study_id_counts(rows, "StudyID")
    target = counts_path or new_output_dir(spark, "study_id_counts") + ".csv"
    csv.write_csv(counts, target)
    return csv.read_csv(spark, target, "StudyID STRING, Count BIGINT") \
        .orderBy("Count", "StudyID", ascending=[False, True])


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows that break a key, uniqueness, reference or length rule."""
    return catalog.constraint_violations(*_levels(spark, tables_dir))


def cascade_delete(spark: SparkSession, tables_dir: str, ids: Iterable[str] = ("QAPHANTOM-01",),
                   out: str | None = None) -> DataFrame:
    """Remove the given patients and all their studies and series.

    Writes the next version of each catalog table and returns the removed rows.
    """
    result = catalog.cascade_delete(*_levels(spark, tables_dir), ids)
    target = out or new_output_dir(spark, "cascade_delete")
    for name in ("patients", "studies", "series"):
        write_version(result[name], f"{target}/{name}")
    return write_version(result["removed"], f"{target}/removed")


def series_mix_by_institution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series, expected images and downloads per institution, modality and body part."""
    return catalog.series_mix_by_institution(Tables(spark, tables_dir).series_catalog)


CHANGES_SINCE = "2026-10-01 00:00:00"


def catalog_changes_since(spark: SparkSession, tables_dir: str, since=CHANGES_SINCE) -> DataFrame:
    """Catalog rows created or modified after ``since``."""
    return catalog.changes_since(*_levels(spark, tables_dir), since)
