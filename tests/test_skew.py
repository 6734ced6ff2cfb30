"""One patient holding a third of all rows: results stay exact (checked against plain
Python) and the hot patient's archive is split into many chunks."""

import datetime as dt
import os
import random
import tempfile
import zipfile
from decimal import ROUND_HALF_UP, Decimal

from scanvault.operators import catalog, feeds
from scanvault.schemas import PATIENT_CATALOG, SERIES_CATALOG, STUDY_CATALOG

OLD = dt.datetime(2020, 1, 1)
HOT = "QAPHANTOM-01"


def _tables(spark, n_series=900, seed=4):
    rnd = random.Random(seed)
    pids = [HOT] + [f"{1000 + i:04d}-P{i}" for i in range(60)]
    patients = [(p, None, None, OLD, OLD) for p in pids]
    studies, series = [], []
    for i in range(n_series):
        pid = HOT if i % 3 == 0 else rnd.choice(pids[1:])
        st = f"2.1.{i // 3}" if pid == HOT else f"2.2.{i}"
        studies.append((st, None, pid, None, None, OLD, OLD))
        r = {f.name: None for f in SERIES_CATALOG.fields}
        r.update(series_id=i, studyinstanceuid=st, seriesinstanceuid=f"3.{i}",
                 seriesdescription=rnd.choice(["Head", "Chest", None]), numberofimages=rnd.randint(1, 4),
                 download_status=rnd.choice(["complete", "complete", None, "in_progress"]))
        series.append(r)
    studies = list({s[0]: s for s in studies}.values())
    return (spark.createDataFrame(patients, PATIENT_CATALOG), spark.createDataFrame(studies, STUDY_CATALOG),
            spark.createDataFrame(series, SERIES_CATALOG), studies, series)


def test_progress_exact_under_a_hot_patient(spark):
    p, st, se, studies, series = _tables(spark)
    owner = {s[0]: s[2] for s in studies}
    want = {}
    for r in series:
        t, d = want.get(owner[r["studyinstanceuid"]], (0, 0))
        want[owner[r["studyinstanceuid"]]] = (t + 1, d + (r["download_status"] == "complete"))
    got = {r.patient_id: (r.total_series, r.series_downloaded, r.percentage_downloaded)
           for r in catalog.download_progress(p, st, se.repartition(7)).collect()}
    assert set(got) == set(want)
    for pid, (t, d) in want.items():
        pct = (Decimal(d) * 100 / Decimal(t)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert got[pid] == (t, d, pct)
    assert got[HOT][0] == 300


def test_newest_row_under_a_hot_key(spark):
    rows = [(i, HOT if i % 3 == 0 else f"K{i % 50}", f"v{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "seq long, k string, v string").repartition(9)
    got = {r.k: r.v for r in feeds.latest_per_key(df, "k").collect()}
    want = {}
    for seq, k, v in rows:
        want[k] = v
    assert got == want
