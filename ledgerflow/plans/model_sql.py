"""Reference SQL (DuckDB dialect) for the deterministic model-input jobs."""

from __future__ import annotations

from ledgerflow.operators.features import RECENT_MONTHS
from ledgerflow.plans.training_sql import _BASE, _PRIOR, _TRAINING, _masks_cte, _with
from ledgerflow.plans.training_jobs import MONTHS

_TOKENS = ("list_filter(regexp_split_to_array(lower(coalesce({col}, '')), '\\s+'), "
           "lambda t: t <> '')")

_RECENT = f"""recent AS (
  SELECT * FROM training
  WHERE year_month >= strftime(CAST((SELECT max(year_month) FROM training) || '-01' AS DATE)
                               - INTERVAL {RECENT_MONTHS - 1} MONTH, '%Y-%m')
    AND year_month <= (SELECT max(year_month) FROM training)),
split AS (
  SELECT *, CASE WHEN year_month = (SELECT max(year_month) FROM recent) THEN 'test'
                 ELSE 'train' END AS split
  FROM recent),
vocab AS (
  SELECT token, occurrences,
    CAST(row_number() OVER (ORDER BY occurrences DESC, token) - 1 AS INTEGER) AS vocab_index
  FROM (SELECT token, count(*) AS occurrences
        FROM (SELECT unnest({_TOKENS.format(col='ImportNote')}) AS token
              FROM split WHERE split = 'train')
        GROUP BY token))"""

_CTES = [*_BASE, _masks_cte(MONTHS), _PRIOR, _TRAINING, _RECENT]

RECENT_MONTHS_SQL = _with(*_CTES) + "SELECT * FROM recent"

HOLDOUT_SPLIT_SQL = _with(*_CTES) + "SELECT ID, year_month, split FROM split"

BUILD_VOCABULARY_SQL = _with(*_CTES) + "SELECT token, occurrences, vocab_index FROM vocab"

VECTORIZE_NOTES_SQL = _with(*_CTES) + f"""SELECT p.ID, p.ImportNote, v.vocab_index,
  count(*) AS term_count
FROM (SELECT ID, ImportNote, unnest({_TOKENS.format(col='ImportNote')}) AS token
      FROM (SELECT DISTINCT ID, ImportNote FROM split) WHERE ImportNote IS NOT NULL) p
JOIN vocab v ON v.token = p.token
GROUP BY p.ID, p.ImportNote, v.vocab_index"""

OOV_RATE_BY_MONTH_SQL = _with(*_CTES) + f"""SELECT m.year_month, coalesce(t.tokens, 0) AS tokens,
  coalesce(t.unknown, 0) AS unknown,
  CASE WHEN coalesce(t.tokens, 0) > 0 THEN t.unknown / t.tokens END AS oov_rate
FROM (SELECT DISTINCT year_month FROM training) m
LEFT JOIN (
  SELECT x.year_month, count(*) AS tokens, count(*) FILTER (WHERE v.token IS NULL) AS unknown
  FROM (SELECT year_month, unnest({_TOKENS.format(col='ImportNote')}) AS token FROM training) x
  LEFT JOIN vocab v ON v.token = x.token
  GROUP BY x.year_month) t ON t.year_month = m.year_month"""

EMBED_NOTES_SQL = _with(*_CTES) + f""", pairs AS (
  SELECT DISTINCT ID, ImportNote FROM split WHERE ImportNote IS NOT NULL),
toks AS (
  SELECT ID, ImportNote, unnest({_TOKENS.format(col='ImportNote')}) AS token FROM pairs),
known AS (
  SELECT t.ID, t.ImportNote, v.vector FROM toks t
  JOIN token_vectors v ON v.token = t.token AND v.vector IS NOT NULL),
dims AS (
  SELECT ID, ImportNote, i, avg(CAST(vector[i] AS DOUBLE)) AS m
  FROM known, range(1, 65) r(i) GROUP BY ID, ImportNote, i),
means AS (
  SELECT ID, ImportNote, CAST(list(m ORDER BY i) AS FLOAT[]) AS embedding FROM dims
  GROUP BY ID, ImportNote),
counts AS (
  SELECT p.ID, p.ImportNote,
    (SELECT count(*) FROM toks t WHERE t.ID = p.ID AND t.ImportNote = p.ImportNote) AS total,
    (SELECT count(*) FROM known k WHERE k.ID = p.ID AND k.ImportNote = p.ImportNote) AS known
  FROM pairs p)
SELECT c.ID, c.ImportNote, c.total, c.known, m.embedding
FROM counts c LEFT JOIN means m ON m.ID = c.ID AND m.ImportNote = c.ImportNote"""
