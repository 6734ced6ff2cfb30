"""Catalog versions that share unchanged buckets, against whole tables compared row by row."""

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from oracle import normalized
from scanvault.plans import catalog_sync, versions
from scanvault.schemas import PATIENT_CATALOG
from scanvault.sources.buckets import BucketedVersions
from scanvault.sources.tables import Tables


def patients(spark, *rows):
    return spark.createDataFrame([(i, name, None, None, None) for i, name in rows], PATIENT_CATALOG)


def test_a_batch_rewrites_only_the_buckets_it_touches(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = BucketedVersions(spark, base, "patient_id", PATIENT_CATALOG, buckets=8)
    table.start(patients(spark, *[(f"P{i}", "old") for i in range(40)], (None, "no id")))
    table.start(patients(spark))  # a second start changes nothing
    one = patients(spark, ("P7", "new"))

    def rename(current):
        assert 0 < current.count() < 40
        return current.withColumn("patient_name", F.when(F.col("patient_id") == "P7", "new").otherwise(F.col("patient_name")))

    table.change(1, one, rename)
    before, after = table.manifest(0), table.manifest(1)
    assert sum(before[b] != after[b] for b in before) == 1 and len(before) == 8
    table.change(2, patients(spark), rename)
    assert table.manifest(2) == after
    again = BucketedVersions(spark, base, "patient_id", PATIENT_CATALOG, buckets=99)
    assert (again.buckets, again.versions(), again.read().count(), again.read(0).filter("patient_name = 'new'").count()) == (8, [0, 1, 2], 41, 0)
    assert [tuple(map(tuple, again.changed_keys(v).collect())) for v in (0, 1, 2)] == [(), (("P7", "updated"),), ()]


def test_moved_nulls_and_repeated_rows_are_compared(spark):
    table = BucketedVersions(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "patient_id", PATIENT_CATALOG, buckets=1)

    def rows(*values):
        return spark.createDataFrame([(*v, None, None) for v in values], PATIENT_CATALOG)

    table.start(rows(("P1", "a", None), ("P2", None, None), ("P3", "a", "b"), ("P3", "a", "b"), (None, "a", None)))
    new = rows(("P1", None, "a"), ("P2", "", None), ("P3", "a", "b"), ("P4", None, None), ("P4", "a", None), (None, "b", None))
    table.change(1, new, lambda current: new)
    assert sorted(map(tuple, table.changed_keys(1).collect())) == [("P1", "updated"), ("P2", "updated"), ("P4", "inserted")]


def test_an_interrupted_version_does_not_count(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = BucketedVersions(spark, base, "patient_id", PATIENT_CATALOG, buckets=2)
    table.start(patients(spark))
    os.makedirs(f"{base}/manifest/{1:012d}-begun")
    assert (table.versions(), table.read().count()) == ([0], 0)
    new = patients(spark, ("P1", "new"))
    table.change(1, new, lambda current: current.union(new))
    assert list(map(tuple, table.changed_keys(1).collect())) == [("P1", "inserted")]


def test_history_matches_whole_catalogs_compared_row_by_row(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    state, t = tempfile.mkdtemp(prefix="run-", dir="/tmp"), Tables(spark, folder)
    feeds = ("patient_feed", "study_feed", "series_feed")
    levels = {"patient": 0, "study": 0, "series": 3}  # where the key column stands
    plain = [t]
    for half, now in ((0, datetime(2026, 12, 1)), (1, datetime(2027, 1, 1))):
        part = {name: getattr(t, name).filter(F.col("seq") % 2 == half) for name in feeds}
        versions.incremental_catalog_sync(spark, t.replaced(**part), state, now, buckets=4)
        last = plain[-1].replaced(**part)
        for name in levels:
            job = getattr(catalog_sync, f"{name}_catalog_sync")
            last = last.replaced(**{f"{name}_catalog": job(spark, last, now)})
        plain.append(last)

    want = []
    for name, at in levels.items():
        tables = [normalized(getattr(p, f"{name}_catalog").collect()) for p in plain]
        assert normalized(versions.catalog_versions(spark, state)[name].read().collect()) == tables[-1]
        want.append((name, 0, None, None, len(tables[0])))
        for version, (old, new) in enumerate(zip(tables, tables[1:]), 1):
            known = {r[at] for r in old}
            changed = {r[at] for r in set(new) - set(old)} - {None}
            want += [(name, version, key, "updated" if key in known else "inserted", len(new)) for key in changed]
    assert normalized(versions.catalog_version_history(spark, state).collect()) == normalized(want)
