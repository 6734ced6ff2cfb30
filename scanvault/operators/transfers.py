"""Operators over the download workers' status log (``transfer_log``).

Events arrive out of order and some twice (same ``event_id``). The status of a series
is that of its latest event by event time ``logged_at``, ties broken by the highest
``event_id``, so the result does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanvault.functions.dicom import ntz_literal
from scanvault.operators.catalog import COMPLETE, IN_PROGRESS

EVENT_FIELDS = ("status", "worker", "files_received", "logged_at", "event_id")


def distinct_events(log: DataFrame) -> DataFrame:
    """Each event once (rows sharing an ``event_id`` are copies)."""
    return log.dropDuplicates(["event_id"])


def latest_events(log: DataFrame) -> DataFrame:
    """The winning event per series: latest ``logged_at``, then highest ``event_id``.

    A grouped ``max_by`` keeps one candidate per series per task before the shuffle.
    Deduplication is not needed for the choice itself: copies are equal rows.
    """
    return (log.groupBy("seriesinstanceuid")
            .agg(F.max_by(F.struct(*EVENT_FIELDS), F.struct("logged_at", "event_id")).alias("_e"))
            .select("seriesinstanceuid", *[F.col("_e")[c].alias(c) for c in EVENT_FIELDS]))


def apply_statuses(series: DataFrame, latest: DataFrame, now) -> DataFrame:
    """Next series catalog: series with events take the winning status and
    ``date_modified = now``; others keep both. Events of unknown series are ignored."""
    ts = ntz_literal(now)
    win = latest.select("seriesinstanceuid", F.col("status").alias("_status"),
                        F.lit(True).alias("_hit"))
    j = series.join(win, "seriesinstanceuid", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select(*[
        F.when(hit, F.col("_status")).otherwise(F.col("download_status")).alias(c)
        if c == "download_status" else
        F.when(hit, ts).otherwise(F.col("date_modified")).alias(c)
        if c == "date_modified" else F.col(c)
        for c in series.columns])


def stalled_transfers(log: DataFrame, series: DataFrame, now) -> DataFrame:
    """Series whose last event is a start and whose catalog status is still in progress.

    Only events of series the catalog shows in progress can qualify, so the log is
    cut to those series (a semi join) before the per-series reduction.
    """
    waiting = (series.filter(F.col("download_status") == F.lit(IN_PROGRESS))
               .select("series_id", "seriesinstanceuid"))
    events = log.join(waiting.select("seriesinstanceuid"), "seriesinstanceuid", "left_semi")
    latest = latest_events(events).filter(F.col("status") == F.lit(IN_PROGRESS))
    j = waiting.join(latest, "seriesinstanceuid")
    waited = F.timestamp_diff("MICROSECOND", F.col("logged_at"), ntz_literal(now)) / F.lit(3.6e9)
    return j.select("series_id", "seriesinstanceuid", "worker",
                    F.col("logged_at").alias("started_at"),
                    waited.cast("double").alias("hours_waiting"))


def hour_of(ts: str) -> F.Column:
    """The instant truncated to its hour, as TIMESTAMP_NTZ."""
    c = F.col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def throughput_hourly(log: DataFrame) -> DataFrame:
    """Completions and received files per hour and worker."""
    done = distinct_events(log).filter(F.col("status") == F.lit(COMPLETE))
    return (done.groupBy(hour_of("logged_at").alias("hour"), "worker")
            .agg(F.count(F.lit(1)).alias("series_completed"),
                 F.coalesce(F.sum("files_received"), F.lit(0)).cast("bigint")
                 .alias("files_received")))


def transfer_durations(log: DataFrame) -> DataFrame:
    """How long each series' winning transfer took.

    For every series whose latest event is a completion: the latest start logged at
    or before that completion (ties by event id), its worker, and the hours between
    them (NULL when no start was logged). An as-of match written as two grouped
    reductions per series, so no series' events are gathered in one place beyond
    one row per task before the shuffle.
    """
    done = (latest_events(log).filter(F.col("status") == F.lit(COMPLETE))
            .select("seriesinstanceuid", F.col("logged_at").alias("completed_at"),
                    F.col("event_id").alias("_done_id"), F.col("worker").alias("completed_by"),
                    "files_received"))
    starts = (log.filter(F.col("status") == F.lit(IN_PROGRESS))
              .select("seriesinstanceuid", "logged_at", "event_id", "worker")
              .join(done.select("seriesinstanceuid", "completed_at", "_done_id"), "seriesinstanceuid")
              .filter((F.col("logged_at") < F.col("completed_at"))
                      | ((F.col("logged_at") == F.col("completed_at"))
                         & (F.col("event_id") < F.col("_done_id"))))
              .groupBy("seriesinstanceuid")
              .agg(F.max_by(F.struct("logged_at", "worker"), F.struct("logged_at", "event_id"))
                   .alias("_s")))
    j = done.join(starts, "seriesinstanceuid", "left")
    hours = F.timestamp_diff("MICROSECOND", F.col("_s.logged_at"), F.col("completed_at")) / F.lit(3.6e9)
    return j.select("seriesinstanceuid", F.col("_s.logged_at").alias("started_at"), "completed_at",
                    F.col("_s.worker").alias("started_by"), "completed_by", "files_received",
                    hours.cast("double").alias("hours"))


def requeue_stalled(series: DataFrame, stalled: DataFrame, min_hours: float, now) -> DataFrame:
    """Next series catalog with long-stalled transfers set back to pending.

    Series of ``stalled`` (see ``stalled_transfers``) waiting at least ``min_hours``
    get a NULL ``download_status`` and ``date_modified = now``, so the worklist
    retries them; every other series keeps its values.
    """
    ts = ntz_literal(now)
    due = (stalled.filter(F.col("hours_waiting") >= F.lit(float(min_hours)))
           .select("series_id", F.lit(True).alias("_due")))
    j = series.join(due, "series_id", "left")
    hit = F.coalesce(F.col("_due"), F.lit(False))
    return j.select(*[
        F.when(hit, F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
        if c == "download_status" else
        F.when(hit, ts).otherwise(F.col(c)).alias(c) if c == "date_modified" else F.col(c)
        for c in series.columns])
