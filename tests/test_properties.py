"""Properties: exact rounding against Python decimals, newest-row choice independent
of row order and partitioning, and idempotent upserts."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scanvault.functions.dicom import exact_percentage
from scanvault.operators import catalog, feeds
from scanvault.schemas import PATIENT_CATALOG, SERIES_CATALOG, STUDY_CATALOG

pairs = st.lists(st.tuples(st.integers(1, 10**9), st.integers(0, 10**9)).map(
    lambda t: (min(t[1], t[0]), t[0])), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(pairs)
def test_percentage_is_exact_half_up(spark, rows):
    df = spark.createDataFrame(rows, "d long, t long")
    got = [r[0] for r in df.select(exact_percentage("d", "t")).collect()]
    want = [(Decimal(d) * 100 / Decimal(t)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            for d, t in rows]
    assert got == want


feed_rows = st.lists(st.tuples(st.integers(0, 30), st.sampled_from(["A", "B", "C", None, ""]),
                               st.sampled_from(["x", "y", None])), max_size=30)


@settings(max_examples=10, deadline=None)
@given(feed_rows, st.integers(1, 5))
def test_newest_row_independent_of_partitioning(spark, rows, parts):
    # Rows sharing seq are copies, as in a feed delivered twice.
    by_seq = {}
    for seq, k, v in rows:
        by_seq.setdefault(seq, (seq, k, v))
    rows = list(by_seq.values()) + list(by_seq.values())[:3]
    df = spark.createDataFrame(rows, "seq long, k string, v string")
    a = sorted(map(tuple, feeds.latest_per_key(df, "k").collect()), key=str)
    b = sorted(map(tuple, feeds.latest_per_key(df.repartition(parts, "v").orderBy(F.rand(1)), "k")
                   .collect()), key=str)
    want = {}
    for seq, k, v in rows:
        if k not in want or seq > want[k][0]:
            want[k] = (seq, k, v)
    assert a == b == sorted(want.values(), key=str)


def test_studyid_join_multiplies_reused_ids(spark):
    old = dt.datetime(2020, 1, 1)
    p = spark.createDataFrame([("P1", None, None, old, old)], PATIENT_CATALOG)
    s = spark.createDataFrame([("U1", "S1", "P1", None, None, old, old),
                               ("U2", "S1", "P1", None, None, old, old)], STUDY_CATALOG)
    r = {f.name: None for f in SERIES_CATALOG.fields}
    r.update(series_id=1, studyid="S1", studyinstanceuid="U1", seriesinstanceuid="1.1")
    se = spark.createDataFrame([r], SERIES_CATALOG)
    assert catalog.hierarchy(p, s, se).count() == 1
    assert catalog.hierarchy(p, s, se, on="studyid").count() == 2


def _python_datetime(d, t):
    """The DICOM date/time rule in plain Python."""
    import re
    if d is None:
        return None
    d = d.strip(" ")
    if not re.fullmatch(r"[0-9]{8}", d):
        return None
    try:
        day = dt.datetime(int(d[:4]), int(d[4:6]), int(d[6:8]))
    except ValueError:
        return None
    tt = None if t is None else t.strip(" ")
    if not tt:
        return day
    m = re.fullmatch(r"([0-9]{2})(?:([0-9]{2})(?:([0-9]{2})(\.[0-9]{1,6})?)?)?", tt)
    if not m:
        return None
    h, mi, s = int(m.group(1)), int(m.group(2) or 0), int(m.group(3) or 0)
    us = int((m.group(4) or ".")[1:].ljust(6, "0") or 0)
    if h > 23 or mi > 59 or s > 59:
        return None
    return day.replace(hour=h, minute=mi, second=s, microsecond=us)


digits = st.text(alphabet="0123456789", min_size=0, max_size=9)
dates = st.one_of(st.none(), digits, st.dates(dt.date(1900, 1, 1), dt.date(2099, 12, 31)).map(
    lambda x: x.strftime("%Y%m%d")), st.sampled_from(["2024.01.31", "20240231 ", " 20230229", ""]))
times = st.one_of(st.none(), digits, st.sampled_from(["", " 0815 ", "174501.25", "10:10:10", "2460",
                                                      "235959.999999", "120000.1234567", "12."]))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(dates, times), min_size=1, max_size=40))
def test_dicom_datetime_matches_plain_python(spark, pairs):
    from scanvault.functions.dicom import dicom_datetime
    df = spark.createDataFrame(pairs, "d string, t string")
    got = [r[0] for r in df.select(dicom_datetime("d", "t")).collect()]
    assert got == [_python_datetime(d, t) for d, t in pairs]
