"""Reference SQL for the streaming jobs: each must end with the batch job's rows."""

from __future__ import annotations

from ledgerflow.plans import monitor_sql, request_sql, training_sql
from ledgerflow.plans.training_sql import _with

# An event is an id and a window of event time: the streaming state forgets ids once their window has closed.
_ON_TIME = """dist AS (
  SELECT event_id, state_machine, execution_id, status, event_time, received_at, cause FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, time_bucket(INTERVAL 60 SECOND, event_time) ORDER BY received_at,
      state_machine NULLS FIRST, execution_id NULLS FIRST, status NULLS FIRST,
      event_time NULLS FIRST, cause NULLS FIRST) AS rn
    FROM execution_events) WHERE rn = 1
      AND (epoch_us(received_at) - epoch_us(event_time)) / 1e6 <= 120)"""

FAILURE_ALARM_STREAM_SQL = _with(_ON_TIME, monitor_sql._WINDOWS) + "SELECT * FROM windows"

STREAM_ALARM_TRANSITIONS_SQL = _with(_ON_TIME, monitor_sql._WINDOWS, monitor_sql._RUNS) + """SELECT
  state_machine, window_start AS transition_time, 'ALARM' AS state FROM runs WHERE run_start
UNION ALL SELECT state_machine, window_end, 'OK' FROM runs WHERE run_end"""

STREAM_SUGGESTIONS_SQL = request_sql.BATCH_SUGGESTIONS_SQL

STREAM_EDA_NOTES_SQL = training_sql.EDA_NOTES_SQL

STREAM_ACTIVE_CODE_MASKS_SQL = training_sql.ACTIVE_CODE_MASKS_SQL

STREAM_TRAINING_SET_SQL = training_sql.TRAINING_SET_SQL

STREAM_UNANSWERED_BATCHES_SQL = """SELECT request_id, division, endpoint, sent_at, sent_at + INTERVAL 120 SECOND AS deadline
FROM suggestion_requests q WHERE NOT EXISTS (
  SELECT 1 FROM suggestion_responses r WHERE r.request_id = q.request_id AND r.success
    AND r.answered_at BETWEEN q.sent_at AND q.sent_at + INTERVAL 120 SECOND)"""
