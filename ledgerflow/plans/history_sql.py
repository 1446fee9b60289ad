"""Reference SQL (DuckDB dialect) for the history jobs."""

from __future__ import annotations

from ledgerflow.plans.training_sql import _BASE, _with

REPEAT_WORDING_CODES_SQL = _with(*_BASE, """worded AS (
  SELECT _rid, ID, Division, syscreated, ExactRGSCode,
    nullif(regexp_replace(lower(ImportNote), '[0-9[:space:]]+', '', 'g'), '') AS wording FROM eligible)""") + """SELECT
  w.ID, w.Division, w.syscreated, w.ExactRGSCode, min(e.ExactRGSCode) AS previous_code
FROM (SELECT w.*, (SELECT max(e.syscreated) FROM worded e WHERE e.Division = w.Division
    AND e.wording = w.wording AND e.syscreated < w.syscreated) AS latest FROM worded w) w
LEFT JOIN worded e ON e.Division = w.Division AND e.wording = w.wording AND e.syscreated = w.latest
GROUP BY w._rid, w.ID, w.Division, w.syscreated, w.ExactRGSCode"""

LABEL_TIMELINE_SQL = """WITH one AS (
  SELECT ID, edited_at, new_label FROM label_edits
  QUALIFY row_number() OVER (PARTITION BY ID, edited_at ORDER BY edit_id DESC, new_label DESC NULLS LAST) = 1),
marked AS (
  SELECT *, lag(new_label) OVER w AS before, row_number() OVER w AS place
  FROM one WINDOW w AS (PARTITION BY ID ORDER BY edited_at))
SELECT ID, new_label AS label, edited_at AS valid_from,
  lead(edited_at) OVER (PARTITION BY ID ORDER BY edited_at) AS valid_to
FROM marked WHERE place = 1 OR before IS DISTINCT FROM new_label"""

CODE_MIX_DRIFT_SQL = _with(*_BASE, """months AS (
  SELECT substr(syscreated, 1, 7) AS m, CAST(substr(syscreated, 1, 7) || '-01' AS DATE) AS day, ExactRGSCode AS code FROM eligible)""",
    """own AS (SELECT m, day, code, count(*) AS n FROM months GROUP BY ALL)""",
    """present AS (SELECT m, day, sum(n) AS rows FROM own GROUP BY ALL)""",
    """base AS (SELECT p.m, o.code, sum(o.n) AS n FROM present p
  JOIN own o ON o.day < p.day AND o.day >= p.day - INTERVAL 6 MONTH GROUP BY ALL)""",
    """gaps AS (SELECT coalesce(o.m, b.m) AS m, coalesce(o.n, 0) AS own_n, coalesce(b.n, 0) AS base_n
  FROM own o FULL JOIN base b ON o.m = b.m AND o.code = b.code)""") + """SELECT p.m AS year_month, CAST(p.rows AS BIGINT) AS rows,
  CAST(coalesce(sum(own_n) FILTER (base_n = 0), 0) AS BIGINT) AS unseen_rows,
  sum(abs(own_n / p.rows - base_n / t.rows)) / 2 AS drift
FROM present p JOIN gaps g ON g.m = p.m LEFT JOIN (SELECT m, sum(n) AS rows FROM base GROUP BY m) t ON t.m = p.m
GROUP BY p.m, p.rows"""
