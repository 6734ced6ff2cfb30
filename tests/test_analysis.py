"""Ties, hot patients and what leaves the site in the research jobs."""

import csv
import glob
import tempfile
from datetime import datetime

from scanvault.operators import analysis
from scanvault.plans.research import deidentified_series_export
from scanvault.schemas import TABLES
from scanvault.sources.tables import Tables


def table(spark, name, rows):
    blank = dict.fromkeys(TABLES[name].fieldNames())
    return spark.createDataFrame([{**blank, **r} for r in rows], TABLES[name])


def catalog(spark, series):
    """One made-up patient with one study."""
    return (table(spark, "patient_catalog", [dict(patient_id="P", patient_name="SECRET^NAME", patient_sex="F")]),
            table(spark, "study_catalog", [dict(studyinstanceuid="S", patient_id="P", study_datetime=datetime(2026, 3, 5, 23))]),
            table(spark, "series_catalog", [dict(studyinstanceuid="S", modality="CT", download_status="complete",
                                                 validation="complete", **row) for row in series]))


def test_ties_go_to_more_images_and_then_to_the_smaller_id(spark):
    thickness = {"a": float("nan"), "b": 0.0, "c": 1.0, "d": 1.0, "e": 1.0, "f": 0.5}
    images = {"a": 9, "b": 9, "c": 2, "d": 3, "e": 3, "f": 1}
    tables = catalog(spark, [dict(series_id=i, seriesinstanceuid=u, slice_thickness=t) for i, (u, t) in enumerate(thickness.items())])
    stored = [dict(path=f"/{copy}/{u}{i}", seriesinstanceuid=u, sopinstanceuid=f"{u}{i}") for u, n in images.items()
              for i in range(n) for copy in (1, 2)]
    out = analysis.thinnest_series(*tables, table(spark, "stored_files", stored), "CT", 2).collect()
    assert [(r.series_id, r.images, r.paths) for r in out] == [(3, 3, ["/1/d0", "/1/d1", "/1/d2"])]


def test_export_holds_only_keys_days_and_settings(spark):
    names = ("patient_catalog", "study_catalog", "series_catalog")
    tables = Tables(spark, "unused", dict(zip(names, catalog(spark, [dict(
        series_id=1, seriesinstanceuid="U", seriesdescription="made-up free text", kvp=120.0)]))))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    deidentified_series_export(spark, tables, salt="pepper", path=f"{folder}/out.csv")
    rows = [row for part in glob.glob(f"{folder}/out.csv/part-*") for row in csv.reader(open(part))]
    assert rows[0] == ["patient_key", "study_key", "series_key", "study_day", "patient_sex", "modality", "bodypartexamined",
                       "numberofimages", "slice_thickness", "kvp"]
    assert [len(v) for v in rows[1][:3]] == [64] * 3 and rows[1][3:] == ["0", "F", "CT", "", "", "", "120.0"]
