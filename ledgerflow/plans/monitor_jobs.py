"""Runnable failure-monitoring jobs over the execution event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import monitor
from ledgerflow.session import apply_job_settings, new_run_dir
from ledgerflow.sources.streams import stream_table
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming.events import EventStream


def _distinct(spark: SparkSession, root: str) -> DataFrame:
    """One row per event, without the error texts."""
    apply_job_settings(spark)
    events = read_table(spark, root, "execution_events").select(*monitor.EVENT_COLUMNS)
    return monitor.distinct_events(events.drop("cause"))


def distinct_execution_events_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per event, its first receipt, appended by a stream that can stop and resume."""
    apply_job_settings(spark)
    stream = EventStream(spark, new_run_dir(spark, "distinct-events"))
    stream.run(stream_table(spark, root, "execution_events"))
    return stream.events.read()


def failure_windows_job(spark: SparkSession, root: str) -> DataFrame:
    """Failed executions per workflow per 60-second window, with the breach flag."""
    return monitor.failure_windows(_distinct(spark, root))


def failure_alarm_job(spark: SparkSession, root: str) -> DataFrame:
    """ALARM and OK transitions per workflow."""
    return monitor.alarm_transitions(monitor.failure_windows(_distinct(spark, root)))


def alarm_episodes_job(spark: SparkSession, root: str) -> DataFrame:
    """Each alarm episode with its start, recovery, windows and failures."""
    return monitor.alarm_episodes(monitor.failure_windows(_distinct(spark, root)))


def failures_by_machine_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Events per workflow, day and status."""
    return monitor.outcomes_by_day(_distinct(spark, root))


def late_event_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Late arrivals and the worst delay per workflow and day."""
    return monitor.late_events(_distinct(spark, root))


def execution_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    """One summary per workflow run."""
    return monitor.execution_outcomes(_distinct(spark, root))
