"""Failure monitoring of workflow runs from their execution status events.

The alarm rule: a workflow is in alarm for every 60-second window (aligned to
whole UTC minutes) holding more failed executions than the threshold (zero),
and back to OK at the first window after such a run of windows. Windows
without failures are healthy, never missing.

Events can arrive more than once; a redelivery repeats an ``event_id`` with a
later ``received_at``. Every report first keeps one row per ``event_id``, its
earliest receipt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EVENT_COLUMNS = ["event_id", "state_machine", "execution_id", "status", "event_time",
                 "received_at", "cause"]

#: Statuses that end a workflow run.
TERMINAL_STATUSES = ("SUCCEEDED", "FAILED", "TIMED_OUT", "ABORTED")

#: Alarm period, threshold and the lateness limit of the streaming alarm.
PERIOD_SECONDS = 60
THRESHOLD = 0
LATENESS_SECONDS = 120


def utc_day(ts_col: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts_col) / 86_400_000_000).cast("int"))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: its earliest receipt.

    An aggregation with a map-side partial step (sort-based, as its buffer is a
    struct): redeliveries collapse within each partition before the shuffle. Rows tied on the earliest receipt should be exact
    copies; otherwise the smallest remaining values win, so the pick is stable.
    ``cause``, the last to decide, may be absent: its texts need not be shuffled for counts.
    """
    columns = [c for c in EVENT_COLUMNS if c in events.columns]
    others = [c for c in columns if c not in ("event_id", "received_at")]
    first = F.min(F.struct("received_at", *others)).alias("_first")
    return (events.groupBy("event_id").agg(first)
            .select("event_id", *[F.col(f"_first.{c}").alias(c) for c in others],
                    F.col("_first.received_at").alias("received_at"))
            .select(*columns))


def failure_windows(events: DataFrame, period_seconds: int = PERIOD_SECONDS,
                    threshold: int = THRESHOLD) -> DataFrame:
    """Failures per workflow in tumbling windows; ``breaching`` above the threshold.

    ``events`` must already hold one row per event.
    """
    window = F.window("event_time", f"{period_seconds} seconds")
    return (events.where(F.col("status") == "FAILED")
            .groupBy("state_machine", window.alias("w"))
            .agg(F.count(F.lit(1)).alias("failures"))
            .select("state_machine", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "failures",
                    (F.col("failures") > threshold).alias("breaching")))


def _runs(windows: DataFrame, period_seconds: int) -> DataFrame:
    """Breaching windows with ``run_start`` / ``run_end`` flags of consecutive runs."""
    breaching = windows.where(F.col("breaching"))
    w = Window.partitionBy("state_machine").orderBy("window_start")
    start_us = F.unix_micros("window_start")
    prev_us = F.lag(start_us).over(w)
    next_us = F.lead(start_us).over(w)
    step = period_seconds * 1_000_000
    return (breaching
            .withColumn("run_start", prev_us.isNull() | (start_us - prev_us != step))
            .withColumn("run_end", next_us.isNull() | (next_us - start_us != step)))


def alarm_transitions(windows: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """``ALARM`` at the first window of each breaching run, ``OK`` at the window after it."""
    runs = _runs(windows, period_seconds)
    alarms = runs.where("run_start").select(
        "state_machine", F.col("window_start").alias("transition_time"),
        F.lit("ALARM").alias("state"))
    oks = runs.where("run_end").select(
        "state_machine", F.col("window_end").alias("transition_time"), F.lit("OK").alias("state"))
    return alarms.unionByName(oks)


def alarm_episodes(windows: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Each alarm episode: start, recovery time, windows and failures."""
    runs = _runs(windows, period_seconds)
    w = (Window.partitionBy("state_machine").orderBy("window_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = runs.withColumn("episode", F.sum(F.col("run_start").cast("int")).over(w))
    return (numbered.groupBy("state_machine", "episode")
            .agg(F.min("window_start").alias("alarm_start"),
                 F.max("window_end").alias("ok_time"),
                 F.count(F.lit(1)).alias("windows"),
                 F.sum("failures").alias("failures"))
            .drop("episode"))


def outcomes_by_day(events: DataFrame) -> DataFrame:
    """Events per workflow, UTC day and status."""
    return (events.groupBy("state_machine", utc_day("event_time").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("events")))


def delay_seconds() -> F.Column:
    return (F.unix_micros("received_at") - F.unix_micros("event_time")) / 1e6


def late_events(events: DataFrame, limit_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Per workflow and UTC day: events, events later than the limit, and the worst delay."""
    delay = delay_seconds()
    return (events.groupBy("state_machine", utc_day("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(delay > limit_seconds).alias("late"),
                 F.max(delay).alias("max_delay_seconds")))


def execution_outcomes(events: DataFrame) -> DataFrame:
    """One summary per run: workflow, event count, start, end, outcome and duration.

    The outcome is the status of the latest terminal event, ties by status
    ascending, found with one ``min`` over (-time, status).
    """
    terminal = F.col("status").isin(*TERMINAL_STATUSES)
    last_terminal = F.min(F.when(terminal, F.struct(
        (-F.unix_micros("event_time")).alias("neg_us"), F.col("status"),
        F.col("event_time"))))
    runs = (events.groupBy("execution_id")
            .agg(F.min(F.struct("event_time", "state_machine"))["state_machine"]
                 .alias("state_machine"),
                 F.count(F.lit(1)).alias("events"),
                 F.min("event_time").alias("started_at"),
                 last_terminal.alias("_end")))
    ended = F.col("_end.event_time")
    return runs.select(
        "execution_id", "state_machine", "events", "started_at", ended.alias("ended_at"),
        F.col("_end.status").alias("outcome"),
        ((F.unix_micros(ended) - F.unix_micros("started_at")) / 1e6).alias("duration_seconds"))
