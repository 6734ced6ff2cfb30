"""Operators over find-response feeds (patient, study and series levels).

A feed row is one response of the image server, in arrival order ``seq``. A delivered
batch can arrive twice, so a repeated ``seq`` is a whole-row copy; a key can occur in
several responses, and the highest ``seq`` is the newest.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanvault.functions.dicom import (dicom_datetime, in_cohort, is_blank, is_matching,
                                       parse_double, parse_int)

# Keys each feed level needs before it can enter the catalog, in report order.
REQUIRED_KEYS = {
    "patient": ("patient_id",),
    "study": ("studyid", "patient_id", "studyinstanceuid"),
    "series": ("seriesinstanceuid",),
}

# Series feed columns typed as INT and as DOUBLE in the catalog.
SERIES_INT_COLUMNS = ("seriesnumber", "numberofimages", "number_of_slices")
SERIES_DOUBLE_COLUMNS = ("slice_thickness", "spacing_between_slices", "kvp")

DEFAULT_ALLOW = ("QAPHANTOM-01",)


def matching_responses(feed: DataFrame, status: str = "status", seq: str = "seq",
                       dedupe: bool = True) -> DataFrame:
    """Responses that carry a match, each delivered row once.

    Rows sharing ``seq`` are whole copies, so deduplicating on ``seq`` alone is exact
    and shuffles one narrow key instead of every column. Callers that go on to keep
    the newest row per key pass ``dedupe=False``: copies are identical, so that
    reduction already keeps one of them, and the extra shuffle is saved.
    """
    if status in feed.columns:
        feed = feed.filter(is_matching(status))
    return feed.dropDuplicates([seq]) if dedupe else feed


def latest_per_key(df: DataFrame, keys: Sequence[str] | str, order: str = "seq") -> DataFrame:
    """One row per key: the row with the highest ``order`` value.

    Written as a grouped ``max_by`` so each task reduces its rows to one per key
    before the shuffle; a hot key (one patient with a third of the rows) costs one
    row per task rather than one oversized partition.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    values = [c for c in df.columns if c not in keys]
    if not values:
        return df.dropDuplicates(keys)
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in values]), F.col(order)).alias("_row")))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in values]).select(*df.columns)


def require_keys(df: DataFrame, keys: Iterable[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with every key present and the rejects.

    Only NULL and '' are blank; a value of spaces is kept.
    """
    keys = list(keys)
    blank = F.lit(False)
    for k in keys:
        blank = blank | is_blank(k)
    return df.filter(~blank), df.filter(blank)


def missing_keys(keys: Iterable[str]) -> F.Column:
    """Comma-joined names of the blank keys of a row, in the order given."""
    return F.concat_ws(",", *[F.when(is_blank(k), F.lit(k)) for k in keys])


def key_rejects(patient_feed: DataFrame, study_feed: DataFrame,
                series_feed: DataFrame) -> DataFrame:
    """Matching responses of each level that lack a key the catalog needs."""
    parts = []
    for level, feed in (("patient", patient_feed), ("study", study_feed), ("series", series_feed)):
        keys = REQUIRED_KEYS[level]
        rows = matching_responses(feed.select("seq", "status", *keys))
        _, rejected = require_keys(rows, keys)
        parts.append(rejected.select(F.lit(level).alias("level"), "seq",
                                     missing_keys(keys).alias("missing")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cohort_patients(patient_feed: DataFrame, allow: Iterable[str] = DEFAULT_ALLOW) -> DataFrame:
    """Distinct cohort patients of the patient feed with their number of responses."""
    rows = matching_responses(patient_feed.select("seq", "status", "patient_id"))
    return (rows.filter(in_cohort("patient_id", allow))
            .groupBy("patient_id").agg(F.count("seq").alias("responses")))


def kept_patients(patient_feed: DataFrame, allow: Iterable[str] = DEFAULT_ALLOW) -> DataFrame:
    """Newest matching response per cohort patient: the rows a patient sync applies."""
    rows = matching_responses(patient_feed.select("seq", "status", "patient_id", "patient_name",
                                                  "patient_sex"), dedupe=False)
    rows = rows.filter(~is_blank("patient_id") & in_cohort("patient_id", allow)).drop("status")
    return latest_per_key(rows, "patient_id")


def study_rows(study_feed: DataFrame) -> DataFrame:
    """Study responses projected to catalog columns, with ``study_datetime`` parsed."""
    return study_feed.select(
        "seq", "status", "studyinstanceuid", "studyid", "patient_id",
        dicom_datetime("study_date", "study_time").alias("study_datetime"),
        "accession_number")


def kept_study_rows(study_feed: DataFrame, patients: DataFrame) -> DataFrame:
    """Matching study responses with all keys present whose patient is catalogued.

    Every kept row is returned (the studies extract holds them all); the per-UID
    choice is ``latest_per_key``.
    """
    rows = matching_responses(study_rows(study_feed)).drop("status")
    rows, _ = require_keys(rows, REQUIRED_KEYS["study"])
    return rows.join(patients.select("patient_id"), "patient_id", "left_semi")


def kept_studies(study_feed: DataFrame, patients: DataFrame) -> DataFrame:
    """Newest kept study response per study instance UID."""
    rows = matching_responses(study_rows(study_feed), dedupe=False).drop("status")
    rows, _ = require_keys(rows, REQUIRED_KEYS["study"])
    rows = rows.join(patients.select("patient_id"), "patient_id", "left_semi")
    return latest_per_key(rows, "studyinstanceuid")


def studies_of_catalogued_patients(study_feed: DataFrame, patients: DataFrame) -> DataFrame:
    """Matching study responses whose patient is in the patient catalog."""
    rows = matching_responses(study_feed.select("seq", "status", "patient_id",
                                                "studyinstanceuid", "studyid"))
    return (rows.join(patients.select("patient_id"), "patient_id", "left_semi")
            .select("seq", "patient_id", "studyinstanceuid", "studyid"))


def series_of_catalogued_studies(series_feed: DataFrame, studies: DataFrame) -> DataFrame:
    """Matching series responses of catalogued studies, with the study's StudyID."""
    rows = matching_responses(series_feed.select("seq", "status", "seriesinstanceuid",
                                                 "studyinstanceuid"))
    return (rows.join(studies.select("studyinstanceuid", "studyid"), "studyinstanceuid")
            .select("seq", "seriesinstanceuid", "studyinstanceuid", "studyid"))


def typed_series(series_feed: DataFrame) -> DataFrame:
    """Series responses with typed values: datetime, integers and decimals parsed."""
    cols = []
    for c in series_feed.columns:
        if c in SERIES_INT_COLUMNS:
            cols.append(parse_int(c).alias(c))
        elif c in SERIES_DOUBLE_COLUMNS:
            cols.append(parse_double(c).alias(c))
        elif c == "series_date":
            cols.append(dicom_datetime("series_date", "series_time").alias("series_datetime"))
        elif c != "series_time":
            cols.append(F.col(c))
    return series_feed.select(*cols)


def latest_series_responses(series_feed: DataFrame) -> DataFrame:
    """Newest matching response per series instance UID, feed columns unchanged."""
    rows = matching_responses(series_feed, dedupe=False).filter(~is_blank("seriesinstanceuid"))
    return latest_per_key(rows, "seriesinstanceuid")


def kept_series(series_feed: DataFrame, studies: DataFrame) -> DataFrame:
    """Newest typed response per series UID, for series of catalogued studies.

    The parent's ``studyid`` is attached; statuses are not part of a feed row.
    """
    rows = matching_responses(series_feed, dedupe=False).filter(~is_blank("seriesinstanceuid"))
    rows = rows.join(studies.select("studyinstanceuid", "studyid"), "studyinstanceuid")
    latest = latest_per_key(rows.drop("status"), "seriesinstanceuid")
    return typed_series(latest)
