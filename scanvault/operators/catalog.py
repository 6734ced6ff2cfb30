"""Reports and checks over the three catalog tables.

Series meet studies on ``studyinstanceuid`` and studies meet patients on
``patient_id``, exactly: NULL keys never match, and the reusable site ``studyid`` is
never a join key (it would multiply rows when a StudyID is reused).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanvault.functions.dicom import exact_percentage, is_blank, ntz_literal

COMPLETE = "complete"
IN_PROGRESS = "in_progress"


def catalogued_studies(studies: DataFrame, patients: DataFrame) -> DataFrame:
    """Studies whose patient is in the patient catalog (a semi join: keys are unique)."""
    return studies.join(patients.select("patient_id"), "patient_id", "left_semi")


def hierarchy(patients: DataFrame, studies: DataFrame, series: DataFrame,
              on: str = "studyinstanceuid") -> DataFrame:
    """One row per series with its study and patient; unmatched series are left out.

    ``on="studyid"`` joins series to studies on the site StudyID instead, as older
    catalogs did; a reused StudyID then pairs a series with every study carrying it,
    which is how repeated IDs multiply rows (see ``reused_study_ids``).
    """
    st = catalogued_studies(studies.select("studyinstanceuid", "studyid", "patient_id"), patients)
    cols = ["series_id", "seriesinstanceuid", "studyinstanceuid", "download_status", "validation"]
    if on == "studyid":
        se = series.select(*cols, F.col("studyid").alias("_series_studyid"))
        j = se.join(st.withColumnRenamed("studyinstanceuid", "_study_uid"),
                    F.col("_series_studyid") == F.col("studyid"))
    else:
        j = series.select(*cols).join(st, "studyinstanceuid")
    return j.select("series_id", "seriesinstanceuid", "studyinstanceuid", "studyid",
                    "patient_id", "download_status", "validation")


def _series_counts_per_patient(patients: DataFrame, studies: DataFrame, series: DataFrame,
                               extra: dict | None = None) -> DataFrame:
    """Series counts per patient, pre-aggregated per study before the study join.

    Series are reduced to one row per study UID on the map side, so the shuffle
    carries study-level partial counts; the hot phantom patient is summed from
    those partials rather than from raw series rows.
    """
    status = F.col("download_status")
    measures = {"total_series": F.count(F.lit(1)),
                "series_downloaded": F.count_if(status == F.lit(COMPLETE))}
    measures.update(extra or {})
    per_study = (series.filter(F.col("studyinstanceuid").isNotNull())
                 .groupBy("studyinstanceuid")
                 .agg(*[m.alias(k) for k, m in measures.items()]))
    st = catalogued_studies(studies.select("studyinstanceuid", "patient_id"), patients)
    return (per_study.join(st, "studyinstanceuid")
            .groupBy("patient_id")
            .agg(*[F.sum(k).cast("bigint").alias(k) for k in measures]))


def download_progress(patients: DataFrame, studies: DataFrame, series: DataFrame) -> DataFrame:
    """Per patient: catalogued series, downloaded series and the exact percentage."""
    counts = _series_counts_per_patient(patients, studies, series)
    return counts.select("patient_id", "total_series", "series_downloaded",
                         exact_percentage("series_downloaded", "total_series")
                         .alias("percentage_downloaded"))


def complete_patients(progress: DataFrame) -> DataFrame:
    """Patients all of whose series are downloaded, by counts (not the rounded %)."""
    return (progress.filter(F.col("series_downloaded") == F.col("total_series"))
            .select("patient_id", "total_series"))


def blocking_series_per_patient(patients: DataFrame, studies: DataFrame,
                                series: DataFrame) -> DataFrame:
    """For patients not yet complete, the series still blocking their archive by status."""
    status = F.col("download_status")
    extra = {"pending": F.count_if(is_blank(status)),
             "in_progress": F.count_if(status == F.lit(IN_PROGRESS)),
             "other": F.count_if(~is_blank(status) & ~status.isin(COMPLETE, IN_PROGRESS))}
    counts = _series_counts_per_patient(patients, studies, series, extra)
    return (counts.filter(F.col("series_downloaded") < F.col("total_series"))
            .select("patient_id", "total_series", "pending", "in_progress", "other"))


def pending_series(patients: DataFrame, studies: DataFrame, series: DataFrame,
                   include_in_progress: bool = False) -> DataFrame:
    """Catalogued series still waiting for download, with the keys a retrieval needs.

    Pending means ``download_status`` NULL or ''; with ``include_in_progress`` an
    interrupted ``in_progress`` series counts too.
    """
    status = F.col("download_status")
    waiting = is_blank(status)
    if include_in_progress:
        waiting = waiting | (status == F.lit(IN_PROGRESS))
    st = catalogued_studies(studies.select("studyinstanceuid", "patient_id"), patients)
    return (series.filter(waiting)
            .select("series_id", "seriesinstanceuid", "seriesdescription", "studyinstanceuid",
                    "numberofimages")
            .join(st, "studyinstanceuid")
            .select("series_id", "seriesinstanceuid", "seriesdescription", "patient_id",
                    "studyinstanceuid", "numberofimages"))


def next_batch(worklist: DataFrame, n: int = 1) -> DataFrame:
    """The next ``n`` series of a worklist in a fixed order: UID in binary order (a
    missing UID last), then series_id. A top-``n`` sort, so no full ordering of the
    worklist is shuffled."""
    return worklist.orderBy(F.col("seriesinstanceuid").asc_nulls_last(), F.col("series_id")).limit(n)


INVENTORY_STUDY_COLUMNS = ("studyid", "patient_id", "study_datetime", "studyinstanceuid",
                           "accession_number")
INVENTORY_SERIES_COLUMNS = ("series_id", "studyid", "seriesinstanceuid", "series_datetime",
                            "seriesnumber", "modality", "institutionname",
                            "institutionaldepartmentname", "seriesdescription",
                            "bodypartexamined", "numberofimages")


def inventory(patients: DataFrame, studies: DataFrame, series: DataFrame) -> DataFrame:
    """Flat patient-study-series rows, keeping patients without studies and studies
    without series (NULL keys never match).

    Patients meet their studies in an inner join, which Spark can split where one patient
    has a large share of all studies; those without any are added from an anti join.
    """
    st = studies.select(F.col("patient_id").alias("_pid"), F.col("studyinstanceuid").alias("_suid"),
                        *[F.col(c).alias(f"Studies__{c}") for c in INVENTORY_STUDY_COLUMNS])
    se = series.select(F.col("studyinstanceuid").alias("_se_suid"),
                       *[F.col(c).alias(f"Series__{c}") for c in INVENTORY_SERIES_COLUMNS])
    p = patients.select("patient_id", "patient_name", "patient_sex")
    joined = (p.join(st, p["patient_id"] == st["_pid"])
              .join(se, F.col("_suid") == F.col("_se_suid"), "left"))
    alone = p.join(studies.select("patient_id"), "patient_id", "left_anti")
    joined = joined.unionByName(alone, allowMissingColumns=True)
    return joined.select("patient_id", "patient_name", "patient_sex",
                         *[f"Studies__{c}" for c in INVENTORY_STUDY_COLUMNS],
                         *[f"Series__{c}" for c in INVENTORY_SERIES_COLUMNS])


def inventory_order() -> list:
    """Patient, study UID and series UID (NULLs first), then series id."""
    return [F.col("patient_id").asc_nulls_first(),
            F.col("Studies__studyinstanceuid").asc_nulls_first(),
            F.col("Series__seriesinstanceuid").asc_nulls_first(),
            F.col("Series__series_id").asc_nulls_first()]


def order_inventory(inv: DataFrame) -> DataFrame:
    return inv.orderBy(*inventory_order())


def first_inventory_rows(inv: DataFrame, cap: int | None) -> DataFrame:
    """The first ``cap`` inventory rows in inventory order (all rows when None).

    A large cap is not taken with a top-k sort (every task would keep ``cap`` rows
    and one task would merge them all): rows get their dense position from
    range-partitioned counts and those past the cap are filtered out in parallel.
    """
    if cap is None:
        return order_inventory(inv)
    from scanvault.operators.merge import with_positions
    placed = with_positions(inv, inventory_order(), "_pos")
    return order_inventory(placed.filter(F.col("_pos") <= F.lit(cap)).drop("_pos"))


def study_id_counts(studies: DataFrame, column: str = "studyid") -> DataFrame:
    """``StudyID``, ``Count`` for every non-NULL ID, most frequent first."""
    return (studies.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("StudyID")).agg(F.count(F.lit(1)).alias("Count"))
            .orderBy(F.desc("Count"), F.asc("StudyID")))


def reused_study_ids(studies: DataFrame) -> DataFrame:
    """StudyIDs on two or more studies, with the patients and UIDs they span."""
    return (studies.filter(~is_blank("studyid"))
            .groupBy("studyid")
            .agg(F.count(F.lit(1)).alias("studies"),
                 F.count_distinct("patient_id").alias("patients"),
                 F.min("studyinstanceuid").alias("first_uid"))
            .filter(F.col("studies") >= 2))


def series_mix_by_institution(series: DataFrame) -> DataFrame:
    """Series, expected images and downloaded series per institution, modality and body part."""
    return (series.groupBy("institutionname", "modality", "bodypartexamined")
            .agg(F.count(F.lit(1)).alias("series"),
                 F.coalesce(F.sum("numberofimages"), F.lit(0)).cast("bigint").alias("images"),
                 F.count_if(F.col("download_status") == F.lit(COMPLETE)).alias("downloaded")))


# Column length limits of the catalog schema.
LENGTH_LIMITS = {
    "study": {"studyid": 64, "patient_id": 64, "studyinstanceuid": 64, "accession_number": 64},
    "series": {"studyid": 64, "seriesinstanceuid": 64, "bodypartexamined": 64, "modality": 16,
               "institutionname": 255, "institutionaldepartmentname": 255,
               "seriesdescription": 255},
}


def constraint_violations(patients: DataFrame, studies: DataFrame, series: DataFrame) -> DataFrame:
    """Catalog rows that break a key, uniqueness, reference or length rule."""

    def repeated(df, value_col, table, rule, row_key):
        counted = (df.filter(F.col(value_col).isNotNull()).groupBy(value_col)
                   .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1))
        return (df.join(counted.select(value_col), value_col, "left_semi")
                .select(F.lit(table).alias("table_name"), row_key.alias("row_key"),
                        F.lit(rule).alias("rule")))

    pkey = F.col("patient_id")
    skey = F.col("studyinstanceuid")
    rkey = F.col("series_id").cast("string")
    parts = [
        repeated(patients, "patient_id", "patient", "duplicate_key", pkey),
        repeated(studies, "studyinstanceuid", "study", "duplicate_key", skey),
        repeated(series, "series_id", "series", "duplicate_key", rkey),
        repeated(studies, "studyid", "study", "duplicate_studyid", skey),
        repeated(series, "seriesinstanceuid", "series", "duplicate_series_uid", rkey),
        (studies.filter(pkey.isNotNull())
         .join(patients.select("patient_id"), "patient_id", "left_anti")
         .select(F.lit("study").alias("table_name"), skey.alias("row_key"),
                 F.lit("orphan_patient").alias("rule"))),
        (series.filter(skey.isNotNull())
         .join(studies.select("studyinstanceuid"), "studyinstanceuid", "left_anti")
         .select(F.lit("series").alias("table_name"), rkey.alias("row_key"),
                 F.lit("orphan_study").alias("rule"))),
    ]
    for table, df, key in (("study", studies, skey), ("series", series, rkey)):
        too_long = F.lit(False)
        for c, limit in LENGTH_LIMITS[table].items():
            too_long = too_long | F.coalesce(F.length(c) > limit, F.lit(False))
        parts.append(df.filter(too_long).select(F.lit(table).alias("table_name"),
                                                key.alias("row_key"),
                                                F.lit("too_long").alias("rule")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def cascade_delete(patients: DataFrame, studies: DataFrame, series: DataFrame,
                   ids) -> dict[str, DataFrame]:
    """Remove patients and everything under them.

    ``ids`` is a list of patient IDs or a DataFrame with a ``patient_id`` column (for
    long lists, which then travel as a join instead of an inlined ``IN`` list).
    Returns the next versions (``patients``, ``studies``, ``series``) and ``removed``,
    one row per removed row (``table_name``, ``row_key``).
    """
    if isinstance(ids, DataFrame):
        gone = ids.select("patient_id").filter(F.col("patient_id").isNotNull()).distinct()
    else:
        spark = patients.sparkSession
        gone = spark.createDataFrame([(i,) for i in dict.fromkeys(ids) if i is not None],
                                     "patient_id STRING")
    removed_patients = patients.join(gone, "patient_id", "left_semi")
    removed_studies = studies.join(gone, "patient_id", "left_semi")
    removed_series = series.join(removed_studies.select("studyinstanceuid"), "studyinstanceuid",
                                 "left_semi")
    removed = (removed_patients.select(F.lit("patient").alias("table_name"),
                                       F.col("patient_id").alias("row_key"))
               .unionByName(removed_studies.select(F.lit("study").alias("table_name"),
                                                   F.col("studyinstanceuid").alias("row_key")))
               .unionByName(removed_series.select(F.lit("series").alias("table_name"),
                                                  F.col("series_id").cast("string").alias("row_key"))))
    return {
        "patients": patients.join(gone, "patient_id", "left_anti"),
        "studies": studies.join(gone, "patient_id", "left_anti"),
        "series": series.join(removed_studies.select("studyinstanceuid"), "studyinstanceuid",
                              "left_anti"),
        "removed": removed,
    }


def changes_since(patients: DataFrame, studies: DataFrame, series: DataFrame, since) -> DataFrame:
    """Catalog rows created or modified after ``since``."""
    ts = ntz_literal(since)

    def part(df, table, key):
        created = F.coalesce(F.col("date_created") > ts, F.lit(False))
        modified = F.coalesce(F.col("date_modified") > ts, F.lit(False))
        return (df.filter(created | modified)
                .select(F.lit(table).alias("table_name"), key.alias("row_key"),
                        F.when(created, F.lit("created")).otherwise(F.lit("modified"))
                        .alias("change"), "date_modified"))

    return (part(patients, "patient", F.col("patient_id"))
            .unionByName(part(studies, "study", F.col("studyinstanceuid")))
            .unionByName(part(series, "series", F.col("series_id").cast("string"))))
