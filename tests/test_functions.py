"""Column functions on hand-built rows, including odd values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from scanvault.functions import dicom as fn


def _one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_cohort_rule(spark):
    ids = ["4999-A", "5000-A", "1234-", "ANON-1", None, "", "0001-x", "12a4-BB", "QAPHANTOM-01",
           " 123-AB", "1234_AB"]
    got = _one_col(spark, ids, lambda c: fn.in_cohort(c, allow=["QAPHANTOM-01"]))
    assert got == [True, False, False, False, False, False, True, False, True, False, False]


def test_dicom_datetime(spark):
    rows = [("20240131", "174501.25"), ("20240131", "0815"), ("20240131", None), ("20240131", ""),
            (None, "101010"), ("20240231", "101010"), (" 20240131 ", " 08 "), ("2024.01.31", "101010"),
            ("20240131", "10:10:10"), ("20240131", "246000"), ("20240131", "101010.123456"),
            ("20240131", "1010.5")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(fn.dicom_datetime("d", "t")).collect()]
    assert got == [dt.datetime(2024, 1, 31, 17, 45, 1, 250000), dt.datetime(2024, 1, 31, 8, 15),
                   dt.datetime(2024, 1, 31), dt.datetime(2024, 1, 31), None, None,
                   dt.datetime(2024, 1, 31, 8), None, None, None,
                   dt.datetime(2024, 1, 31, 10, 10, 10, 123456), None]


def test_numbers(spark):
    vals = [" 12 ", "1\\1", "n/a", "", None, "+3", "1.5", "-0.625", "1e2"]
    ints = _one_col(spark, vals, fn.parse_int)
    dbls = _one_col(spark, vals, fn.parse_double)
    assert ints == [12, None, None, None, None, 3, None, None, None]
    assert dbls == [12.0, None, None, None, None, 3.0, 1.5, -0.625, 100.0]


def test_uid_parts(spark):
    uids = ["1.2.3.4.5.6.7.8.9", "1.2.3", "123"]
    assert _one_col(spark, uids, fn.uid_tail) == ["8.9", "2.3", "123"]
    assert _one_col(spark, uids, fn.uid_rest) == ["7.8.9", "", "123"]


def test_path_segments_stay_under_root(spark):
    got = _one_col(spark, ["../x", "/x", "a:b%", "..", "...", "", "ok"], fn.path_segment)
    assert got == ["..%2Fx", "%2Fx", "a%3Ab%25", "%2E%2E", "%2E%2E%2E", "", "ok"]
    df = spark.createDataFrame([("P1", "../x", "1.2"), ("P1", None, "1.3")], "p string, d string, s string")
    paths = [r[0] for r in df.select(fn.download_path("/root/dl", "p", "d", "s")).collect()]
    assert paths == ["/root/dl/P1/..%2Fx/1.2.dcm", "/root/dl/P1/Unknown_Series/1.3.dcm"]


def test_archive_names(spark):
    df = spark.createDataFrame([("AA-BB-CC", 7)], "p string, n int")
    assert df.select(fn.archive_name("p", "n")).first()[0] == "AA-BB-CC__seriesCount7.zip"
    paths = ["/a/AA-BB-CC__seriesCount7.zip", "/a/x__seriesCount7__seriesCount12.zip",
             "/a/x__seriesCount7b.zip", "/a/x_seriesCount7.zip", "/a/x__seriesCount7.zip.tmp",
             "/a/__seriesCount3.zip"]
    got = _one_col(spark, paths, fn.parse_archive_path)
    assert [None if g is None else (g["patient_id"], g["count"]) for g in got] == [
        ("AA-BB-CC", 7), ("x__seriesCount7", 12), None, None, None, ("", 3)]


def test_exact_percentage(spark):
    df = spark.createDataFrame([(23, 160), (41, 160), (2, 3), (99999, 100000), (1, 1)], "d long, t long")
    got = [r[0] for r in df.select(fn.exact_percentage("d", "t")).collect()]
    assert got == [Decimal("14.38"), Decimal("25.63"), Decimal("66.67"), Decimal("100.00"),
                   Decimal("100.00")]


def test_snapshot_name():
    assert fn.inventory_snapshot_name(dt.datetime(2026, 11, 1, 3, 4, 5)) == \
        "dicom_inventory_2026-11-01_03-04-05.csv"


def test_a_final_line_break_is_not_part_of_a_number_or_date(spark):
    row = spark.createDataFrame([("12\n", "20240131\n", "101112\n")], "n string, d string, t string").select(
        fn.parse_int("n"), fn.dicom_datetime("d", "t"), fn.dicom_datetime(F.lit("20240131"), "t"),
        fn.parse_archive_path(F.lit("/a/P1__seriesCount3\n.zip"))).first()
    assert list(row) == [None] * 4
