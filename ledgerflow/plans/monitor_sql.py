"""Reference SQL (DuckDB dialect) for the failure-monitoring jobs."""

from __future__ import annotations

from ledgerflow.plans.training_sql import _with

_DISTINCT = """dist AS (
  SELECT event_id, state_machine, execution_id, status, event_time, received_at, cause FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at,
      state_machine NULLS FIRST, execution_id NULLS FIRST, status NULLS FIRST,
      event_time NULLS FIRST, cause NULLS FIRST) AS rn
    FROM execution_events) WHERE rn = 1)"""

_WINDOWS = """windows AS (
  SELECT state_machine, time_bucket(INTERVAL 60 SECOND, event_time) AS window_start,
    time_bucket(INTERVAL 60 SECOND, event_time) + INTERVAL 60 SECOND AS window_end,
    count(*) AS failures, count(*) > 0 AS breaching
  FROM dist WHERE status = 'FAILED' GROUP BY 1, 2)"""

_RUNS = """runs AS (
  SELECT *,
    coalesce(lag(window_start) OVER w + INTERVAL 60 SECOND <> window_start, true) AS run_start,
    coalesce(lead(window_start) OVER w <> window_start + INTERVAL 60 SECOND, true) AS run_end
  FROM windows WHERE breaching
  WINDOW w AS (PARTITION BY state_machine ORDER BY window_start))"""

DISTINCT_EXECUTION_EVENTS_SQL = _with(_DISTINCT) + "SELECT * FROM dist"

FAILURE_WINDOWS_SQL = _with(_DISTINCT, _WINDOWS) + "SELECT * FROM windows"

FAILURE_ALARM_SQL = _with(_DISTINCT, _WINDOWS, _RUNS) + """SELECT state_machine,
  window_start AS transition_time, 'ALARM' AS state FROM runs WHERE run_start
UNION ALL SELECT state_machine, window_end, 'OK' FROM runs WHERE run_end"""

ALARM_EPISODES_SQL = _with(_DISTINCT, _WINDOWS, _RUNS) + """SELECT state_machine,
  min(window_start) AS alarm_start, max(window_end) AS ok_time, count(*) AS windows,
  sum(failures) AS failures
FROM (SELECT *, sum(CAST(run_start AS INTEGER)) OVER (PARTITION BY state_machine
        ORDER BY window_start ROWS UNBOUNDED PRECEDING) AS episode FROM runs)
GROUP BY state_machine, episode"""

FAILURES_BY_MACHINE_DAY_SQL = _with(_DISTINCT) + """SELECT state_machine,
  CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, status, count(*) AS events
FROM dist GROUP BY 1, 2, 3"""

LATE_EVENT_REPORT_SQL = _with(_DISTINCT) + """SELECT state_machine,
  CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events,
  count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(event_time)) / 1e6 > 120) AS late,
  max((epoch_us(received_at) - epoch_us(event_time)) / 1e6) AS max_delay_seconds
FROM dist GROUP BY 1, 2"""

EXECUTION_OUTCOMES_SQL = _with(_DISTINCT) + """SELECT execution_id,
  arg_min(state_machine, (event_time, state_machine)) AS state_machine, count(*) AS events,
  min(event_time) AS started_at,
  max(event_time) FILTER (WHERE status IN ('SUCCEEDED', 'FAILED', 'TIMED_OUT', 'ABORTED')) AS ended_at,
  arg_min(status, (-epoch_us(event_time), status))
    FILTER (WHERE status IN ('SUCCEEDED', 'FAILED', 'TIMED_OUT', 'ABORTED')) AS outcome,
  (epoch_us(max(event_time) FILTER (WHERE status IN ('SUCCEEDED', 'FAILED', 'TIMED_OUT', 'ABORTED')))
   - epoch_us(min(event_time))) / 1e6 AS duration_seconds
FROM dist GROUP BY execution_id"""
