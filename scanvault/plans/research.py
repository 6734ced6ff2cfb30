"""Research jobs: series to analyse, follow-up intervals and exports without identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanvault.operators import analysis
from scanvault.session import new_output_dir
from scanvault.sources.csv import write_csv
from scanvault.sources.tables import Tables


def analysis_series_selection(spark: SparkSession, tables_dir: str, modality: str = "CT",
                              min_images: int = 10) -> DataFrame:
    """For each study the thinnest downloaded and validated series, with its image files.

    ``min_images`` leaves out scout images and reports.
    """
    t = Tables(spark, tables_dir)
    return analysis.thinnest_series(t.patient_catalog, t.study_catalog, t.series_catalog, t.stored_files, modality, min_images)


def followup_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's imaging visits in time order, with the days between them."""
    t = Tables(spark, tables_dir)
    return analysis.visits(t.patient_catalog, t.study_catalog)


def deidentified_series_export(spark: SparkSession, tables_dir: str, salt: str = "change-me",
                               path: str | None = None) -> DataFrame:
    """Write the series catalog as CSV for other sites, without names, dates, free text or original ids."""
    t = Tables(spark, tables_dir)
    rows = analysis.deidentified_series(t.patient_catalog, t.study_catalog, t.series_catalog, salt)
    write_csv(rows, path or f"{new_output_dir(spark, 'deidentified')}/series.csv")
    return rows
