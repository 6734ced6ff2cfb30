"""Catalog sync jobs: fold the find-response feeds into the patient, study and series
catalogs, plus previews of what a sync would change and listings derived from the
server's object headers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from scanvault.operators import feeds, merge, server
from scanvault.plans import RUN_CLOCK
from scanvault.session import new_output_dir
from scanvault.sources.csv import studies_extract, write_csv
from scanvault.sources.tables import Tables, write_version


def cohort_patients(spark: SparkSession, tables_dir: str,
                    allow: Iterable[str] = feeds.DEFAULT_ALLOW) -> DataFrame:
    """Distinct cohort patients of the patient feed, with their response counts."""
    return feeds.cohort_patients(Tables(spark, tables_dir).patient_feed, allow)


def feed_key_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching feed rows lacking a key the catalog needs: level, seq, missing keys."""
    t = Tables(spark, tables_dir)
    return feeds.key_rejects(t.patient_feed, t.study_feed, t.series_feed)


def latest_series_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest matching series response per series instance UID."""
    columns = ["seq", "studyinstanceuid", "seriesinstanceuid", "numberofimages", "seriesdescription", "received_at"]
    feed = Tables(spark, tables_dir).series_feed.select("status", *columns)
    return feeds.latest_series_responses(feed).select(*columns)


def studies_of_catalogued_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Study responses of patients already in the catalog."""
    t = Tables(spark, tables_dir)
    return feeds.studies_of_catalogued_patients(t.study_feed, t.patient_catalog)


def series_of_catalogued_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series responses of catalogued studies, with the study's StudyID."""
    t = Tables(spark, tables_dir)
    return feeds.series_of_catalogued_studies(t.series_feed, t.study_catalog)


def typed_series_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching series responses with parsed datetime and numbers."""
    rows = feeds.matching_responses(Tables(spark, tables_dir).series_feed)
    return feeds.typed_series(rows).select(
        "seq", "series_datetime", "seriesnumber", "numberofimages", "number_of_slices",
        "slice_thickness", "kvp")


def patient_catalog_sync(spark: SparkSession, tables_dir: str, now=RUN_CLOCK,
                         allow: Iterable[str] = feeds.DEFAULT_ALLOW,
                         out: str | None = None) -> DataFrame:
    """Upsert the newest response of each cohort patient into the patient catalog and
    write the next version. Rerunning with the same ``now`` gives the same table."""
    t = Tables(spark, tables_dir)
    nxt = merge.upsert_patients(t.patient_catalog, feeds.kept_patients(t.patient_feed, allow), now)
    return write_version(nxt, out or new_output_dir(spark, "patient_catalog"), ("patient_id",))


def study_catalog_sync(spark: SparkSession, tables_dir: str, now=RUN_CLOCK,
                       out: str | None = None, extract: str | None = None) -> DataFrame:
    """Upsert kept study responses on the study UID and write the next version.

    Also writes the studies CSV extract holding every kept response (before the
    per-UID choice), the input of the StudyID diagnosis.
    """
    t = Tables(spark, tables_dir)
    rows = feeds.kept_study_rows(t.study_feed, t.patient_catalog)
    target = out or new_output_dir(spark, "study_catalog")
    write_csv(studies_extract(rows), extract or f"{target}-extract.csv")
    nxt = merge.upsert_studies(t.study_catalog, feeds.latest_per_key(rows, "studyinstanceuid"), now)
    return write_version(nxt, target, ("patient_id", "studyinstanceuid"))


def series_catalog_sync(spark: SparkSession, tables_dir: str, now=RUN_CLOCK,
                        out: str | None = None) -> DataFrame:
    """Upsert typed series responses of catalogued studies and write the next version.

    New series get serial ids above every existing one; known ids never change. The newest
    responses are written once, as updates, inserts and their numbers all need them.
    """
    t = Tables(spark, tables_dir)
    current = t.series_catalog
    kept = write_version(feeds.kept_series(t.series_feed, t.study_catalog), new_output_dir(spark, "series_responses"))
    upserted = merge.upsert_series(current, kept, now)
    nxt = merge.assign_series_ids(upserted, current)
    return write_version(nxt, out or new_output_dir(spark, "series_catalog"),
                         ("studyinstanceuid", "seriesinstanceuid"))


def series_catalog_audit_stamps(spark: SparkSession, tables_dir: str, now=RUN_CLOCK) -> DataFrame:
    """Per series: whether the next series sync inserts, updates or keeps it, and the
    audit times it would set."""
    t = Tables(spark, tables_dir)
    kept = feeds.kept_series(t.series_feed, t.study_catalog)
    return merge.audit_preview(t.series_catalog, kept, "seriesinstanceuid", now)


def patient_demographic_overwrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogued patients whose name or sex the next patient sync would change."""
    t = Tables(spark, tables_dir)
    return merge.demographic_overwrites(t.patient_catalog, feeds.kept_patients(t.patient_feed))


def study_reassignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogued studies whose patient the next study sync would change."""
    t = Tables(spark, tables_dir)
    return merge.study_reassignments(t.study_catalog,
                                     feeds.kept_studies(t.study_feed, t.patient_catalog))


def series_listing_from_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series-level listing derived from the server's object headers."""
    return server.series_listing(Tables(spark, tables_dir).server_instances)


def study_listing_from_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Study-level listing derived from the server's object headers."""
    return server.study_listing(Tables(spark, tables_dir).server_instances)


def patient_listing_from_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient-level listing derived from the server's object headers."""
    return server.patient_listing(Tables(spark, tables_dir).server_instances)


def uncatalogued_server_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series the server holds that the catalog does not know yet."""
    t = Tables(spark, tables_dir)
    return server.uncatalogued_series(t.server_instances, t.series_catalog, t.study_catalog)

