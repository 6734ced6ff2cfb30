"""Operators on small hand-built tables: upserts, worklists, validation, archives,
layouts and rankings."""

import datetime as dt

from pyspark.sql import functions as F

from scanvault.operators import catalog, feeds, storage, transfers
from scanvault.schemas import PATIENT_CATALOG, SERIES_CATALOG, STORED_FILES, STUDY_CATALOG

NOW = dt.datetime(2027, 1, 1)
OLD = dt.datetime(2020, 1, 1)


def _series(spark, rows):
    """Series catalog rows from (series_id, study uid, series uid, description, images, status, validation)."""
    full = []
    for sid, st, uid, desc, n, status, val in rows:
        r = {f.name: None for f in SERIES_CATALOG.fields}
        r.update(series_id=sid, studyinstanceuid=st, seriesinstanceuid=uid, seriesdescription=desc,
                 numberofimages=n, download_status=status, validation=val, date_created=OLD,
                 date_modified=OLD)
        full.append(r)
    return spark.createDataFrame(full, SERIES_CATALOG)


def _patients(spark, ids):
    return spark.createDataFrame([(i, "N", "F", OLD, OLD) for i in ids], PATIENT_CATALOG)


def _studies(spark, rows):
    return spark.createDataFrame([(uid, sid, pid, None, None, OLD, OLD) for uid, sid, pid in rows],
                                 STUDY_CATALOG)


def test_latest_per_key_ignores_order_and_copies(spark):
    rows = [(1, "A", "x"), (3, "A", "y"), (3, "A", "y"), (2, "B", "z"), (5, None, "n")]
    df = spark.createDataFrame(rows, "seq long, k string, v string")
    a = {r.k: r.v for r in feeds.latest_per_key(df, "k").collect()}
    b = {r.k: r.v for r in feeds.latest_per_key(df.orderBy(F.desc("seq")).repartition(3), "k").collect()}
    assert a == b == {"A": "y", "B": "z", None: "n"}


def test_worklist_statuses(spark):
    p = _patients(spark, ["P1"])
    st = _studies(spark, [("U1", "S1", "P1"), ("U2", "S2", "GONE")])
    se = _series(spark, [(1, "U1", "a", None, 1, None, None), (2, "U1", "b", None, 1, "", None),
                         (3, "U1", "c", None, 1, "in_progress", None), (4, "U1", "d", None, 1, "complete", None),
                         (5, "U2", "e", None, 1, None, None), (6, None, "f", None, 1, None, None)])
    ids = sorted(r.series_id for r in catalog.pending_series(p, st, se).collect())
    assert ids == [1, 2]
    ids = sorted(r.series_id for r in catalog.pending_series(p, st, se, include_in_progress=True).collect())
    assert ids == [1, 2, 3]


def test_complete_needs_equal_counts(spark):
    prog = spark.createDataFrame([("A", 100000, 99999), ("B", 3, 3)],
                                 "patient_id string, total_series long, series_downloaded long")
    assert [r.patient_id for r in catalog.complete_patients(prog).collect()] == ["B"]


def test_slice_verdicts_and_validation_apply(spark):
    p = _patients(spark, ["P1"])
    st = _studies(spark, [("U1", "S1", "P1")])
    se = _series(spark, [(1, "U1", "a", "Short", 3, "complete", None),
                         (2, "U1", "b", "Exact", 3, "complete", ""),
                         (3, "U1", "c", "Surplus", 3, "complete", None),
                         (4, "U1", "d", "NoFiles", 3, "complete", None),
                         (5, "U1", "e", "Short", 9, None, None)])
    files = []
    for desc, n in (("Short", 2), ("Exact", 3), ("Surplus", 4)):
        for i in range(n):
            files.append((f"/dl/P1/{desc}/{i}.dcm", "P1", None, None, None, None, desc, None, 1, OLD, None))
    stored = spark.createDataFrame(files, STORED_FILES)
    verdicts = storage.slice_verdicts(storage.expected_images(p, st, se), storage.stored_frames(stored, "/dl"))
    got = {r.series_name: (r.stored, r.verdict) for r in verdicts.collect()}
    assert got == {"Short": (2, "failed"), "Exact": (3, "complete"), "Surplus": (4, "complete"),
                   "NoFiles": (None, "failed")}
    assert [r.series_name for r in storage.missing_slices(verdicts).collect()] == ["Short"]
    applied = {r.series_id: r.validation for r in storage.apply_validation(p, st, se, verdicts, NOW).collect()}
    assert applied == {1: "failed", 2: "complete", 3: "complete", 4: "failed", 5: "failed"}


def test_inventory_keeps_lonely_rows(spark):
    p = _patients(spark, ["P1", "P2"])
    st = _studies(spark, [("U1", "S1", "P1"), ("U2", "S2", "P1")])
    se = _series(spark, [(1, "U1", "a", None, 1, None, None)])
    rows = catalog.inventory(p, st, se).collect()
    keys = sorted((r.patient_id, r.Studies__studyinstanceuid, r.Series__series_id) for r in rows)
    assert keys == [("P1", "U1", 1), ("P1", "U2", None), ("P2", None, None)]


def test_latest_transfer_event_wins_by_event_time(spark):
    t0 = dt.datetime(2026, 11, 1)
    log = spark.createDataFrame(
        [(1, "s1", "in_progress", "w1", None, t0), (2, "s1", "complete", "w1", 3, t0 + dt.timedelta(hours=1)),
         (3, "s1", "in_progress", "w2", None, t0 - dt.timedelta(days=2)),
         (3, "s1", "in_progress", "w2", None, t0 - dt.timedelta(days=2)),
         (5, "s2", "in_progress", "w1", None, t0), (4, "s2", "complete", "w1", 1, t0)],
        "event_id long, seriesinstanceuid string, status string, worker string, files_received int, "
        "logged_at timestamp_ntz")
    got = {r.seriesinstanceuid: (r.status, r.event_id) for r in transfers.latest_events(log).collect()}
    assert got == {"s1": ("complete", 2), "s2": ("in_progress", 5)}
    hours = transfers.throughput_hourly(log).collect()
    assert sorted((r.hour, r.series_completed, r.files_received) for r in hours) == [
        (t0, 1, 1), (t0 + dt.timedelta(hours=1), 1, 3)]


def test_inventory_cap_takes_first_rows_in_order(spark):
    p = _patients(spark, ["P2", "P1", "P3"])
    st = _studies(spark, [("U1", "S1", "P1"), ("U2", "S2", "P1"), ("U3", "S3", "P3")])
    se = _series(spark, [(1, "U1", "b", None, 1, None, None), (2, "U1", "a", None, 1, None, None),
                         (3, "U2", None, None, 1, None, None)])
    inv = catalog.inventory(p, st, se)
    ordered = [(r.patient_id, r.Studies__studyinstanceuid, r.Series__seriesinstanceuid)
               for r in catalog.order_inventory(inv).collect()]
    assert ordered[:3] == [("P1", "U1", "a"), ("P1", "U1", "b"), ("P1", "U2", None)]
    for cap in (0, 2, 4, 100):
        got = [(r.patient_id, r.Studies__studyinstanceuid, r.Series__seriesinstanceuid)
               for r in catalog.first_inventory_rows(inv, cap).collect()]
        assert got == ordered[:cap]


def test_requeue_only_long_stalled_series(spark):
    se = _series(spark, [(1, "U1", "a", None, 1, "in_progress", None),
                         (2, "U1", "b", None, 1, "in_progress", None),
                         (3, "U1", "c", None, 1, "complete", None)])
    stalled = spark.createDataFrame([(1, 30.0), (2, 2.0)], "series_id long, hours_waiting double")
    got = {r.series_id: (r.download_status, r.date_modified)
           for r in transfers.requeue_stalled(se, stalled, 24, NOW).collect()}
    assert got == {1: (None, NOW), 2: ("in_progress", OLD), 3: ("complete", OLD)}
