"""Reference SQL (DuckDB dialect) for the report jobs, with the jobs' default parameters."""

from __future__ import annotations

from ledgerflow.plans.report_jobs import LATE_ENTRY_DAYS, TOP_CODES, TOP_DIVISIONS
from ledgerflow.plans.training_sql import (_BASE, _CLASSIFIED, _KEY_VALUES, _NUMBERED,
                                          _SETTLED, _VALID_CREATED, _with)

_USABLE = f"usable AS (SELECT * FROM bank_notes WHERE {_VALID_CREATED})"

NOTE_TYPE_BY_MONTH_SQL = _with(*_CLASSIFIED) + """SELECT substr(syscreated, 1, 7) AS month,
  NoteType, count(*) AS notes FROM typed GROUP BY 1, 2"""

ALLOCATION_STATUS_BY_MONTH_SQL = _with(_NUMBERED, _KEY_VALUES) + f"""SELECT
  substr(n.syscreated, 1, 7) AS month, s.status, count(*) AS notes
FROM numbered n JOIN statuses s ON s._rid = n._rid
WHERE {_VALID_CREATED.replace('syscreated', 'n.syscreated')}
GROUP BY 1, 2"""

NOTES_UPSERT_LATEST_SQL = """SELECT ID, Division, AmountFC, ImportNote, AccountBankAccount,
  syscreated, EntryDate, GLAccountID, RGSCode, ExactRGSCode, ExactRGSCode_sysmodified,
  InTransit, HasGLAccountSuggestions, HasGLAccountSuggestionsCommunity, AllocateMatchInfoJson
FROM (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY
        ExactRGSCode_sysmodified DESC NULLS LAST, ExactRGSCode DESC NULLS LAST,
        Division DESC NULLS LAST, AmountFC DESC NULLS LAST, ImportNote DESC NULLS LAST,
        AccountBankAccount DESC NULLS LAST, syscreated DESC NULLS LAST, EntryDate DESC NULLS LAST,
        GLAccountID DESC NULLS LAST, RGSCode DESC NULLS LAST, InTransit DESC NULLS LAST,
        HasGLAccountSuggestions DESC NULLS LAST, HasGLAccountSuggestionsCommunity DESC NULLS LAST,
        AllocateMatchInfoJson DESC NULLS LAST) AS rn
      FROM bank_notes) WHERE rn = 1"""

DUPLICATE_NOTE_IDS_SQL = """SELECT ID, sum(copies) AS rows, count(*) AS versions,
  count(DISTINCT ExactRGSCode) AS labels
FROM (SELECT ID, Division, AmountFC, ImportNote, AccountBankAccount, syscreated, EntryDate,
        GLAccountID, RGSCode, ExactRGSCode, ExactRGSCode_sysmodified, InTransit,
        HasGLAccountSuggestions, HasGLAccountSuggestionsCommunity, AllocateMatchInfoJson,
        count(*) AS copies
      FROM bank_notes GROUP BY ALL)
GROUP BY ID HAVING sum(copies) > 1"""

LABEL_FUNNEL_BY_MONTH_SQL = _with(*_CLASSIFIED, _SETTLED) + """SELECT
  substr(syscreated, 1, 7) AS month, count(*) AS settled,
  count(*) FILTER (WHERE ExactRGSCode IS NULL) AS unlabelled,
  count(*) FILTER (WHERE ExactRGSCode IS NOT NULL AND (ExactRGSCode_sysmodified IS NULL
                   OR ExactRGSCode_sysmodified <= '2019')) AS stale,
  count(*) FILTER (WHERE ExactRGSCode = 'BLimKruSto' AND ExactRGSCode_sysmodified > '2019') AS excluded,
  count(*) FILTER (WHERE ExactRGSCode IS NOT NULL AND ExactRGSCode <> 'BLimKruSto'
                   AND ExactRGSCode_sysmodified > '2019') AS eligible
FROM settled GROUP BY 1"""

LATE_ENTRY_NOTES_SQL = _with(_USABLE) + f"""SELECT ID, Division, EntryDate, syscreated,
  CAST(CAST(substr(syscreated, 1, 10) AS DATE) - CAST(try_strptime(EntryDate, '%Y-%m-%d') AS DATE)
       AS INTEGER) AS lag_days
FROM usable
WHERE regexp_full_match(EntryDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND try_strptime(EntryDate, '%Y-%m-%d') IS NOT NULL
  AND CAST(substr(syscreated, 1, 10) AS DATE) - CAST(try_strptime(EntryDate, '%Y-%m-%d') AS DATE)
      > {LATE_ENTRY_DAYS}"""

LABEL_EDIT_LAG_SQL = _with(*_CLASSIFIED, _SETTLED) + """, lagged AS (
  SELECT substr(syscreated, 1, 7) AS month,
    CAST(try_strptime(substr(ExactRGSCode_sysmodified, 1, 10), '%Y-%m-%d') AS DATE)
      - CAST(substr(syscreated, 1, 10) AS DATE) AS lag
  FROM settled WHERE ExactRGSCode IS NOT NULL AND ExactRGSCode_sysmodified IS NOT NULL)
SELECT month, count(*) AS rows, avg(lag) AS avg_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days,
  count(*) FILTER (WHERE lag > 365) AS edited_after_year
FROM lagged GROUP BY month"""

AMOUNT_STATS_BY_CODE_SQL = _with(*_BASE) + """SELECT ExactRGSCode, count(*) AS notes,
  count(AmountFC) AS amounts, sum(AmountFC) AS total, min(AmountFC) AS smallest,
  max(AmountFC) AS largest, avg(AmountFC) AS mean
FROM eligible GROUP BY ExactRGSCode"""

TOP_DIVISIONS_BY_NOTES_SQL = _with(*_CLASSIFIED, _SETTLED) + f"""SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, Division) AS INTEGER) AS rank,
    Division, count(*) AS notes, count(*) / (SELECT count(*) FROM settled) AS share
  FROM settled WHERE Division IS NOT NULL GROUP BY Division)
WHERE rank <= {TOP_DIVISIONS}"""

TOP_CODES_PER_DIVISION_SQL = _with(*_BASE) + f"""SELECT Division, rank, ExactRGSCode, uses FROM (
  SELECT Division, ExactRGSCode, count(*) AS uses,
    CAST(row_number() OVER (PARTITION BY Division ORDER BY count(*) DESC, ExactRGSCode) AS INTEGER) AS rank
  FROM eligible WHERE Division IS NOT NULL GROUP BY Division, ExactRGSCode)
WHERE rank <= {TOP_CODES}"""

NOTE_TEXT_QUALITY_SQL = _with(_USABLE) + """SELECT substr(syscreated, 1, 7) AS month,
  count(*) AS rows, count(*) FILTER (WHERE ImportNote IS NULL) AS missing,
  count(*) FILTER (WHERE ImportNote = '') AS empty,
  count(*) FILTER (WHERE ImportNote <> '' AND (regexp_matches(ImportNote, '^\\s')
    OR regexp_matches(ImportNote, '\\s$') OR regexp_matches(ImportNote, '\\s\\s'))) AS padded,
  count(*) FILTER (WHERE length(ImportNote) > 500) AS long,
  count(*) FILTER (WHERE regexp_matches(ImportNote, '[^\\x00-\\x7F]')) AS non_ascii
FROM usable GROUP BY 1"""

TRAINING_SIZE_TREND_SQL = """WITH sizes AS (
  SELECT Timestamp AS run_date, CAST(max(CAST(Value AS DECIMAL(38, 0))) AS BIGINT) AS size
  FROM etl_summary_log
  WHERE Variable = 'Size of training set' AND regexp_full_match(Value, '[0-9]+')
  GROUP BY Timestamp)
SELECT run_date, size, size - lag(size) OVER (ORDER BY run_date) AS change,
  (size - lag(size) OVER (ORDER BY run_date)) / lag(size) OVER (ORDER BY run_date) AS change_pct
FROM sizes"""

LOG_RERUN_DUPLICATES_SQL = """SELECT Timestamp, Username, ProjectName, Variable, Value,
  count(*) AS copies FROM etl_summary_log GROUP BY ALL HAVING count(*) > 1"""

RELABEL_FLOWS_SQL = """SELECT old_label, new_label, count(DISTINCT ID) AS notes, count(DISTINCT edit_id) AS edits
FROM label_edits WHERE old_label <> new_label GROUP BY 1, 2"""
