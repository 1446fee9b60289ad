"""Reference SQL (DuckDB dialect) for the suggestion-request jobs."""

from __future__ import annotations

from ledgerflow.operators.requests import MIN_TOP1, MIN_TOP3
from ledgerflow.plans.training_sql import _with

_BODIES = """bodies AS (
  SELECT request_id, division, sent_at, body,
    coalesce(body IS NOT NULL AND json_valid(body)
             AND regexp_matches(body, '^[ \\t\\n\\r]*\\['), false) AS ok
  FROM suggestion_requests)"""

_ELEMENTS = """elements AS (
  SELECT b.request_id, b.division, CAST(e.key AS INTEGER) AS item_index, e.value AS item,
    e.type AS item_type
  FROM bodies b, json_each(b.body) e WHERE b.ok)"""

_ITEMS = """items AS (
  SELECT request_id, division, item_index,
    CASE WHEN json_type(item, '$.ReferenceId') = 'VARCHAR'
         THEN json_extract_string(item, '$.ReferenceId') END AS reference_id,
    CASE WHEN json_type(item, '$.AmountFC') = 'VARCHAR' THEN
           CASE WHEN regexp_full_match(json_extract_string(item, '$.AmountFC'), '-?[0-9]+(\\.[0-9]+)?')
                THEN CAST(json_extract_string(item, '$.AmountFC') AS DOUBLE) END
         WHEN json_type(item, '$.AmountFC') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN CAST(json_extract(item, '$.AmountFC') AS DOUBLE) END AS amount,
    CASE WHEN json_type(item, '$.ImportNote') = 'VARCHAR'
         THEN json_extract_string(item, '$.ImportNote') END AS ImportNote,
    CASE WHEN json_type(item, '$.MaxSuggestion') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(item, '$.MaxSuggestion') AS INTEGER) END AS MaxSuggestion,
    CASE WHEN json_type(item, '$.ActiveRGS') = 'ARRAY'
         THEN list_transform(list_filter(json_extract(item, '$.ActiveRGS[*]'),
                                         lambda x: json_type(x) = 'VARCHAR'),
                             lambda x: json_extract_string(x, '$')) END AS ActiveRGS,
    json_type(item, '$.AmountFC') AS amount_type
  FROM elements WHERE item_type = 'OBJECT')"""

_CANDIDATES = """candidates AS (
  SELECT i.request_id, i.item_index, i.reference_id, i.MaxSuggestion, s.label,
    max(s.score) AS score,
    (i.ActiveRGS IS NULL OR len(i.ActiveRGS) = 0 OR list_contains(i.ActiveRGS, s.label)) AS allowed
  FROM items i JOIN suggestion_scores s
    ON s.request_id = i.request_id AND s.reference_id = i.reference_id
  WHERE s.score IS NOT NULL
  GROUP BY i.request_id, i.item_index, i.reference_id, i.MaxSuggestion, i.ActiveRGS, s.label)"""

_SUGGESTIONS = """suggestions AS (
  SELECT request_id, item_index, reference_id, CAST(rank AS INTEGER) AS rank, label, score FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, item_index
                                 ORDER BY score DESC, label) AS rank
    FROM candidates WHERE allowed AND MaxSuggestion >= 1)
  WHERE rank <= MaxSuggestion)"""

_LATEST = """latest AS (
  SELECT ID, ExactRGSCode FROM (
    SELECT *, row_number() OVER (PARTITION BY ID ORDER BY
      ExactRGSCode_sysmodified DESC NULLS LAST, ExactRGSCode DESC NULLS LAST,
      Division DESC NULLS LAST, AmountFC DESC NULLS LAST, ImportNote DESC NULLS LAST,
      AccountBankAccount DESC NULLS LAST, syscreated DESC NULLS LAST, EntryDate DESC NULLS LAST,
      GLAccountID DESC NULLS LAST, RGSCode DESC NULLS LAST, InTransit DESC NULLS LAST,
      HasGLAccountSuggestions DESC NULLS LAST, HasGLAccountSuggestionsCommunity DESC NULLS LAST,
      AllocateMatchInfoJson DESC NULLS LAST) AS rn
    FROM bank_notes) WHERE rn = 1),
truth AS (
  SELECT i.request_id, i.item_index, l.ExactRGSCode AS truth
  FROM items i JOIN latest l ON CAST(l.ID AS VARCHAR) = i.reference_id
  WHERE l.ExactRGSCode IS NOT NULL)"""

_BASE = [_BODIES, _ELEMENTS, _ITEMS]

PARSE_REQUESTS_SQL = _with(*_BASE) + """SELECT request_id, division, item_index, reference_id,
  amount, ImportNote, MaxSuggestion, ActiveRGS FROM items"""

REQUEST_REJECTS_SQL = _with(*_BASE) + """SELECT request_id, CAST(NULL AS INTEGER) AS item_index,
  'bad_body' AS problem FROM bodies WHERE NOT ok
UNION ALL SELECT request_id, item_index, 'not_object' FROM elements WHERE item_type <> 'OBJECT'
UNION ALL SELECT request_id, item_index, 'no_reference' FROM items WHERE reference_id IS NULL
UNION ALL SELECT request_id, item_index, 'bad_amount' FROM items
  WHERE amount_type IS NOT NULL AND amount_type <> 'NULL' AND amount IS NULL
UNION ALL SELECT request_id, item_index, 'bad_max' FROM items
  WHERE MaxSuggestion IS NULL OR MaxSuggestion < 1"""

BATCH_SUGGESTIONS_SQL = _with(*_BASE, _CANDIDATES, _SUGGESTIONS) + "SELECT * FROM suggestions"

PROBE_SUGGESTION_CHECK_SQL = _with(*_BASE, _CANDIDATES, _SUGGESTIONS) + """SELECT i.request_id,
  i.item_index, i.reference_id, count(s.label) AS n_suggestions,
  coalesce(i.MaxSuggestion IS NOT NULL AND count(s.label) >= 1
           AND count(s.label) <= i.MaxSuggestion
           AND (i.ActiveRGS IS NULL OR len(i.ActiveRGS) = 0
                OR coalesce(bool_and(list_contains(i.ActiveRGS, s.label)), true)), false) AS success
FROM items i LEFT JOIN suggestions s ON s.request_id = i.request_id AND s.item_index = i.item_index
GROUP BY i.request_id, i.item_index, i.reference_id, i.MaxSuggestion, i.ActiveRGS"""

REQUEST_ACCURACY_GATE_SQL = _with(*_BASE, _CANDIDATES, _SUGGESTIONS, _LATEST) + f"""SELECT
  count(*) AS items,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE h1) / count(*) END AS top1,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE h3) / count(*) END AS top3,
  coalesce(count(*) > 0 AND count(*) FILTER (WHERE h1) / count(*) >= {MIN_TOP1}
           AND count(*) FILTER (WHERE h3) / count(*) >= {MIN_TOP3}, false) AS passed
FROM (
  SELECT t.request_id, t.item_index,
    coalesce(bool_or(s.rank = 1 AND s.label = t.truth), false) AS h1,
    coalesce(bool_or(s.rank <= 3 AND s.label = t.truth), false) AS h3
  FROM truth t LEFT JOIN suggestions s ON s.request_id = t.request_id AND s.item_index = t.item_index
  GROUP BY t.request_id, t.item_index)"""

RETRIED_REQUESTS_SQL = _with(*_BASE) + """, usable AS (
  SELECT * FROM bodies WHERE request_id IN (SELECT request_id FROM items)),
ranked AS (
  SELECT request_id, sent_at, body,
    first_value(request_id) OVER (PARTITION BY body ORDER BY sent_at, request_id) AS first_request_id,
    first_value(sent_at) OVER (PARTITION BY body ORDER BY sent_at, request_id) AS first_sent
  FROM usable)
SELECT request_id, first_request_id,
  (epoch_us(sent_at) - epoch_us(first_sent)) / 1e6 AS delay_seconds
FROM ranked WHERE request_id <> first_request_id"""

MASK_RESTRICTION_EFFECT_SQL = _with(*_BASE, _CANDIDATES, _SUGGESTIONS) + """SELECT c.request_id,
  c.item_index, c.top_any, s.label AS top_allowed, s.label IS NULL OR s.label <> c.top_any AS changed
FROM (SELECT request_id, item_index, arg_min(label, (-score, label)) AS top_any
      FROM candidates GROUP BY request_id, item_index) c
LEFT JOIN suggestions s ON s.request_id = c.request_id AND s.item_index = c.item_index
  AND s.rank = 1"""

REQUEST_VOLUME_BY_DIVISION_DAY_SQL = _with(*_BASE) + """SELECT b.division,
  CAST(b.sent_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS batches,
  coalesce(sum(n.items), 0) AS items, count(*) FILTER (WHERE NOT b.ok) AS bad_bodies
FROM bodies b LEFT JOIN (SELECT request_id, count(*) AS items FROM items GROUP BY request_id) n
  ON n.request_id = b.request_id
GROUP BY 1, 2"""

SCORE_CALIBRATION_SQL = _with(*_BASE, _CANDIDATES, _SUGGESTIONS, _LATEST) + """SELECT
  CAST(least(floor(round(s.score, 3) * 10), 9) AS INTEGER) AS decile, count(*) AS suggestions,
  count(*) FILTER (WHERE s.label = t.truth) AS hits,
  count(*) FILTER (WHERE s.label = t.truth) / count(*) AS hit_rate
FROM suggestions s JOIN truth t ON t.request_id = s.request_id AND t.item_index = s.item_index
GROUP BY 1"""

SUGGESTION_ACCURACY_BY_ENDPOINT_SQL = _with(*_BASE, _CANDIDATES, _SUGGESTIONS, _LATEST) + """SELECT
  r.endpoint, count(*) AS items, count(*) FILTER (WHERE h1) / count(*) AS top1,
  count(*) FILTER (WHERE h3) / count(*) AS top3
FROM (
  SELECT t.request_id, t.item_index,
    coalesce(bool_or(s.rank = 1 AND s.label = t.truth), false) AS h1,
    coalesce(bool_or(s.rank <= 3 AND s.label = t.truth), false) AS h3
  FROM truth t LEFT JOIN suggestions s ON s.request_id = t.request_id AND s.item_index = t.item_index
  GROUP BY t.request_id, t.item_index) x
JOIN suggestion_requests r ON r.request_id = x.request_id
GROUP BY r.endpoint"""

SUGGESTION_LATENCY_BY_ENDPOINT_SQL = """WITH waits AS (
  SELECT r.endpoint, CAST(r.sent_at AT TIME ZONE 'UTC' AS DATE) AS day,
    (SELECT (epoch_us(min(a.answered_at)) - epoch_us(r.sent_at)) / 1000000 FROM suggestion_responses a
     WHERE a.request_id = r.request_id AND a.success AND a.answered_at >= r.sent_at) AS wait
  FROM suggestion_requests r)
SELECT endpoint, day, count(*) AS batches, count(wait) AS answered, avg(wait) AS mean_seconds,
  list_sort(list(wait) FILTER (wait IS NOT NULL))[(count(wait) * 50 + 99) // 100] AS p50_seconds,
  list_sort(list(wait) FILTER (wait IS NOT NULL))[(count(wait) * 95 + 99) // 100] AS p95_seconds,
  max(wait) AS max_seconds
FROM waits GROUP BY 1, 2"""
