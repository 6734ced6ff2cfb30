"""Catalog data prepared for research: image series to analyse, visits over time, shareable extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanvault.operators.catalog import COMPLETE, catalogued_studies


def series_images(stored: DataFrame) -> DataFrame:
    """One path for each image object of each series: the smallest where it is stored several times."""
    readable = stored.filter(F.col("error").isNull() & F.col("sopinstanceuid").isNotNull())
    return readable.groupBy("seriesinstanceuid", "sopinstanceuid").agg(F.min("path").alias("path"))


def thinnest_series(patients: DataFrame, studies: DataFrame, series: DataFrame, stored: DataFrame,
                    modality: str, min_images: int) -> DataFrame:
    """The thinnest downloaded and validated series of each study, with its image files.

    Only series with a slice thickness and at least ``min_images`` images count. Ties go to
    more images, then to the smallest ``series_id``. Images are counted first, and paths are
    gathered only for the series that were chosen.
    """
    thickness = F.col("slice_thickness")
    done = (F.col("download_status") == F.lit(COMPLETE)) & (F.col("validation") == F.lit("complete"))
    usable = series.filter((F.col("modality") == F.lit(modality)) & done & (thickness > 0) & ~F.isnan(thickness)).select(
        "series_id", "seriesinstanceuid", "studyinstanceuid", "slice_thickness")
    usable = usable.join(catalogued_studies(studies.select("studyinstanceuid", "patient_id"), patients), "studyinstanceuid")
    images = series_images(stored.join(usable.select("seriesinstanceuid"), "seriesinstanceuid", "left_semi"))
    counts = images.groupBy("seriesinstanceuid").agg(F.count("*").alias("images")).filter(F.col("images") >= min_images)
    order = F.struct("slice_thickness", -F.col("images"), "series_id")
    row = F.struct("patient_id", "series_id", "seriesinstanceuid", "slice_thickness", "images")
    best = usable.join(counts, "seriesinstanceuid").groupBy("studyinstanceuid").agg(F.min_by(row, order).alias("best")).select(
        "studyinstanceuid", "best.*")
    paths = images.join(best.select("seriesinstanceuid"), "seriesinstanceuid", "left_semi").groupBy("seriesinstanceuid").agg(
        F.sort_array(F.collect_list("path")).alias("paths"))
    return best.join(paths, "seriesinstanceuid").select("studyinstanceuid", "patient_id", "series_id", "seriesinstanceuid",
                                                        "slice_thickness", "images", "paths")


def visits(patients: DataFrame, studies: DataFrame) -> DataFrame:
    """Each patient's imaging dates in order, with the days since the one before and since the first.

    Studies are reduced to dates before a patient's rows meet, so that a patient with a
    large share of all studies has one row per calendar day at most.
    """
    dated = catalogued_studies(studies.filter(F.col("study_datetime").isNotNull()), patients)
    days = dated.groupBy("patient_id", F.to_date("study_datetime").alias("visit_date")).agg(F.count("*").alias("studies"))
    order = Window.partitionBy("patient_id").orderBy("visit_date")
    return days.select("patient_id", "visit_date", F.row_number().over(order).alias("visit"), "studies",
                       F.date_diff("visit_date", F.lag("visit_date").over(order)).alias("days_since_previous"),
                       F.date_diff("visit_date", F.first("visit_date").over(order)).alias("days_since_first"))


def deidentified_series(patients: DataFrame, studies: DataFrame, series: DataFrame, salt: str) -> DataFrame:
    """Catalogued series with salted keys and relative days in place of identifiers and dates.

    Keys are SHA-256 digests, so exports with the same salt can be joined; whoever knows the
    salt can test guesses, so it must stay secret. Days count from the patient's first study.
    """
    def key(column: str) -> F.Column:
        return F.sha2(F.concat(F.lit(salt), column), 256)

    first = studies.groupBy("patient_id").agg(F.min("study_datetime").alias("first_study"))
    parents = (studies.select("studyinstanceuid", "patient_id", "study_datetime")
               .join(patients.select("patient_id", "patient_sex"), "patient_id").join(first, "patient_id"))
    shared = ["modality", "bodypartexamined", "numberofimages", "slice_thickness", "kvp"]
    return series.select("studyinstanceuid", "seriesinstanceuid", *shared).join(parents, "studyinstanceuid").select(
        key("patient_id").alias("patient_key"), key("studyinstanceuid").alias("study_key"),
        key("seriesinstanceuid").alias("series_key"),
        F.date_diff(F.to_date("study_datetime"), F.to_date("first_study")).alias("study_day"), "patient_sex", *shared)
