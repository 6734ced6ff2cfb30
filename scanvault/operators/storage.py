"""Operators over the download tree listing (``stored_files``) and slice validation.

Download paths have the form ``root/<patient>/<series name>/<sop uid>.dcm``. Folder
groups are aggregated on the file side before they meet the catalog, so the join
carries one row per folder, not per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanvault.functions.dicom import is_blank, ntz_literal, parent_folder, series_name
from scanvault.operators.catalog import COMPLETE, catalogued_studies

DEFAULT_DOWNLOAD_ROOT = "/srv/imaging/downloads"


def _under(root: str) -> tuple[str, F.Column]:
    prefix = root.rstrip("/") + "/"
    return prefix, F.col("path").startswith(F.lit(prefix))


def _relative(prefix: str) -> F.Column:
    return F.substring(F.col("path"), len(prefix) + 1, 1 << 30)


def scan_listing(stored: DataFrame, root: str = DEFAULT_DOWNLOAD_ROOT, recursive: bool = True,
                 ignore_case: bool = True) -> DataFrame:
    """Image files under ``root`` as a directory listing would return them.

    Folders whose names start with '_' or '.' are included, unlike Spark's own file
    listing, because a series description may begin with a space-turned-underscore.
    """
    prefix, under = _under(root)
    path = F.col("path")
    ext = F.lower(path).endswith(F.lit(".dcm")) if ignore_case else path.endswith(F.lit(".dcm"))
    keep = under & ext
    if not recursive:
        keep = keep & ~_relative(prefix).contains("/")
    return stored.filter(keep).select("path", "byte_size")


def folder_files(stored: DataFrame, root: str = DEFAULT_DOWNLOAD_ROOT) -> DataFrame:
    """Files at ``root/<patient>/<series name>/<file>.dcm`` (exact case), with their
    folder names and frame count (1 when absent or unreadable)."""
    prefix, under = _under(root)
    parts = F.split(_relative(prefix), "/")
    frames = F.when(F.col("error").isNull() & F.col("numberofframes").isNotNull(),
                    F.col("numberofframes")).otherwise(F.lit(1))
    return (stored.filter(under & F.col("path").endswith(F.lit(".dcm")))
            .select(parts.alias("_parts"), frames.alias("_frames"))
            .filter(F.size("_parts") == 3)
            .select(F.col("_parts")[0].alias("patient_id"), F.col("_parts")[1].alias("series_name"),
                    "_frames"))


def stored_frames(stored: DataFrame, root: str = DEFAULT_DOWNLOAD_ROOT) -> DataFrame:
    """Files and frames per (patient, series name) folder of the download tree."""
    return (folder_files(stored, root).groupBy("patient_id", "series_name")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("_frames").cast("bigint").alias("stored")))


def series_with_patient(patients: DataFrame, studies: DataFrame, series: DataFrame,
                        *columns: str) -> DataFrame:
    """Series joined to their study's catalogued patient, with ``series_name``."""
    st = catalogued_studies(studies.select("studyinstanceuid", "patient_id"), patients)
    return (series.select("studyinstanceuid", *columns)
            .join(st, "studyinstanceuid")
            .withColumn("series_name", series_name("seriesdescription")))


def expected_images(patients: DataFrame, studies: DataFrame, series: DataFrame) -> DataFrame:
    """Expected images per (patient, series name) over downloaded, unvalidated series."""
    todo = series.filter((F.col("download_status") == F.lit(COMPLETE)) & is_blank("validation"))
    return (series_with_patient(patients, studies, todo, "seriesdescription", "numberofimages")
            .groupBy("patient_id", "series_name")
            .agg(F.sum("numberofimages").cast("bigint").alias("expected")))


def slice_verdicts(expected: DataFrame, frames: DataFrame) -> DataFrame:
    """Compare expected groups with stored folders.

    'failed' when no file is stored or fewer frames than expected, 'complete' when at
    least as many (a surplus passes), NULL when the expected count is unknown but
    files exist. Same-named series of a patient share one folder, so they merge; the
    catalog counts instances while files count frames.
    """
    j = expected.join(frames.select("patient_id", "series_name", "stored"),
                      ["patient_id", "series_name"], "left")
    stored = F.col("stored")
    exp = F.col("expected")
    verdict = (F.when(stored.isNull(), F.lit("failed"))
               .when(exp.isNull(), F.lit(None).cast("string"))
               .when(stored < exp, F.lit("failed"))
               .otherwise(F.lit("complete")))
    return j.select("patient_id", "series_name", "expected", "stored", verdict.alias("verdict"))


def missing_slices(verdicts: DataFrame) -> DataFrame:
    """Short groups that have a folder (a missing folder is not reported)."""
    return (verdicts.filter((F.col("verdict") == F.lit("failed")) & F.col("stored").isNotNull())
            .select("patient_id", "series_name", F.col("expected").alias("expected_num_images"),
                    F.col("stored").alias("downloaded_num_images")))


def _with_folder(patients: DataFrame, studies: DataFrame, series: DataFrame) -> DataFrame:
    """All series rows, with the patient and series name of their folder (``_patient`` NULL if not catalogued)."""
    st = catalogued_studies(studies.select("studyinstanceuid", "patient_id"), patients).withColumnRenamed("patient_id", "_patient")
    return series.withColumn("_name", series_name("seriesdescription")).join(st, "studyinstanceuid", "left")


def apply_validation(patients: DataFrame, studies: DataFrame, series: DataFrame,
                     verdicts: DataFrame, now) -> DataFrame:
    """Next series catalog with verdicts written on every series of the patient with
    that series name, downloaded or not; other series keep their values."""
    given = verdicts.filter(F.col("verdict").isNotNull()).select(
        F.col("patient_id").alias("_patient"), F.col("series_name").alias("_name"), "verdict")
    hit = F.col("verdict").isNotNull()
    return _with_folder(patients, studies, series).join(given, ["_patient", "_name"], "left").withColumns({
        "validation": F.coalesce("verdict", "validation"),
        "date_modified": F.when(hit, ntz_literal(now)).otherwise(F.col("date_modified"))}).select(*series.columns)


def missing_objects(objects: DataFrame, stored: DataFrame) -> DataFrame:
    """Objects that no readable stored file holds, in whatever folder."""
    held = stored.filter(F.col("error").isNull()).select("sopinstanceuid")
    return objects.join(held, "sopinstanceuid", "left_anti")


def listed_receipts(receipts: DataFrame, now) -> DataFrame:
    """The files that hold what a run has stored, as rows of the download tree's listing."""
    return receipts.filter(F.col("status") != F.lit("failed")).select(
        "path", "patient_id", "studyinstanceuid", "seriesinstanceuid", F.col("key").alias("sopinstanceuid"),
        "sopclassuid", "seriesdescription", "numberofframes", F.col("bytes").alias("byte_size"),
        ntz_literal(now).alias("modified_at"), F.lit(None).cast("string").alias("error"))


def reopen_validation(patients: DataFrame, studies: DataFrame, series: DataFrame, repaired: DataFrame, now) -> DataFrame:
    """Next series catalog in which the folders of ``repaired`` series wait for validation again.

    A folder holds all series of a patient with the same name, so all of them lose their
    verdict (``date_modified = now``).
    """
    some = series.join(repaired.select("series_id"), "series_id", "left_semi")
    folders = series_with_patient(patients, studies, some, "seriesdescription").select(
        F.col("patient_id").alias("_patient"), F.col("series_name").alias("_name"), F.lit(True).alias("_again")).distinct()
    hit = F.col("_again").isNotNull()
    return _with_folder(patients, studies, series).join(folders, ["_patient", "_name"], "left").withColumns({
        "validation": F.when(~hit, F.col("validation")),
        "date_modified": F.when(hit, ntz_literal(now)).otherwise(F.col("date_modified"))}).select(*series.columns)


def unreadable_files(stored: DataFrame) -> DataFrame:
    """Stored files whose header could not be read, with their folder."""
    return (stored.filter(F.col("error").isNotNull())
            .select("path", parent_folder("path").alias("folder"), "byte_size", "error"))


def orphan_files(stored: DataFrame, series: DataFrame) -> DataFrame:
    """Readable files whose series is unknown to the catalog or not downloaded there."""
    per_uid = (series.filter(F.col("seriesinstanceuid").isNotNull())
               .groupBy("seriesinstanceuid")
               .agg(F.bool_or(F.coalesce(F.col("download_status") == F.lit(COMPLETE), F.lit(False)))
                    .alias("_any_complete")))
    j = (stored.filter(F.col("error").isNull()).select("path", "seriesinstanceuid")
         .join(per_uid, "seriesinstanceuid", "left"))
    reason = (F.when(F.col("_any_complete").isNull(), F.lit("unknown_series"))
              .when(~F.col("_any_complete"), F.lit("not_complete")))
    return j.select("path", "seriesinstanceuid", reason.alias("reason")) \
        .filter(F.col("reason").isNotNull())


def duplicate_instances(stored: DataFrame) -> DataFrame:
    """Objects stored at two or more paths."""
    return (stored.filter(F.col("error").isNull() & F.col("sopinstanceuid").isNotNull())
            .groupBy("sopinstanceuid")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("path").alias("first_path"),
                 F.sum("byte_size").cast("bigint").alias("total_bytes"))
            .filter(F.col("copies") >= 2))


def storage_usage(stored: DataFrame, root: str = DEFAULT_DOWNLOAD_ROOT) -> DataFrame:
    """Files, readable files and bytes per patient folder, with each one's share.

    The grand total is a single number computed by its own aggregate, so no step
    needs a one-partition window over all patients.
    """
    prefix, under = _under(root)
    per_patient = (stored.filter(under)
                   .groupBy(F.substring_index(_relative(prefix), "/", 1).alias("patient_id"))
                   .agg(F.count(F.lit(1)).alias("files"),
                        F.count_if(F.col("error").isNull()).alias("readable_files"),
                        F.sum("byte_size").cast("bigint").alias("total_bytes")))
    total = stored.filter(under).agg(F.sum("byte_size")).first()[0] or 0
    share = (F.col("total_bytes") / F.lit(float(total))) if total else F.lit(None).cast("double")
    return per_patient.withColumn("share", share.cast("double"))


def misfiled_files(stored: DataFrame, series: DataFrame,
                   root: str = DEFAULT_DOWNLOAD_ROOT) -> DataFrame:
    """Readable files in a series-name folder other than their series' catalog name.

    Such files (copies left under an older description, or a description changed
    since download) never count toward their series' validation group. One row per
    file at ``root/<patient>/<folder>/<file>.dcm`` whose series UID is catalogued under
    a different series name (NULL description: 'Unknown_Series').
    """
    prefix, under = _under(root)
    parts = F.split(_relative(prefix), "/")
    files = (stored.filter(under & F.col("path").endswith(F.lit(".dcm")) & F.col("error").isNull()
                           & F.col("seriesinstanceuid").isNotNull())
             .select("path", "seriesinstanceuid", parts.alias("_parts"))
             .filter(F.size("_parts") == 3)
             .select("path", "seriesinstanceuid", F.col("_parts")[1].alias("folder_name")))
    names = (series.filter(F.col("seriesinstanceuid").isNotNull())
             .select("seriesinstanceuid", series_name("seriesdescription").alias("catalog_name")))
    return (files.join(names, "seriesinstanceuid")
            .filter(F.col("folder_name") != F.col("catalog_name"))
            .select("path", "seriesinstanceuid", "folder_name", "catalog_name"))
