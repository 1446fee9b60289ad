"""Reference SQL (DuckDB dialect) for the note, mask and training-set jobs.

Each constant states, over views named after the input tables, what the job of
the same name returns. They are written independently of the Spark plans (the
masks here are a plain range join over every spine month) and serve as the
tests' expected results. Parameters equal the jobs' defaults.
"""

from __future__ import annotations

from ledgerflow.plans.training_jobs import LOOKBACK_MONTH, MONTHS, PERIOD_END, PERIOD_START


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# One id per raw row, so that repeated rows stay separate.
_NUMBERED = "numbered AS (SELECT *, row_number() OVER () AS _rid FROM bank_notes)"

# The three allocation keys; a repeated key keeps its last occurrence.
_KEY_VALUES = """usable_json AS (
  SELECT _rid, AllocateMatchInfoJson AS j FROM numbered
  WHERE AllocateMatchInfoJson IS NOT NULL AND AllocateMatchInfoJson <> ''
    AND json_valid(AllocateMatchInfoJson)
    AND regexp_matches(AllocateMatchInfoJson, '^[ \\t\\n\\r]*\\{')),
key_values AS (
  SELECT u._rid, e.key AS k, arg_max(e.value, e.id) AS val, arg_max(e.type, e.id) AS typ
  FROM usable_json u, json_each(u.j) e
  WHERE e.key IN ('allocation', 'previousAllocation', 'match')
  GROUP BY u._rid, e.key),
key_sources AS (
  SELECT kv._rid, kv.k, kv.typ, s.styp, s.sval
  FROM key_values kv LEFT JOIN LATERAL (
    SELECT arg_max(e.type, e.id) AS styp, arg_max(e.value, e.id) AS sval
    FROM json_each(CASE WHEN kv.typ = 'OBJECT' THEN kv.val ELSE '{}' END) e
    WHERE e.key = 'source') s ON true),
key_classes AS (
  SELECT _rid, k,
    CASE WHEN typ <> 'OBJECT' THEN NULL
         WHEN styp IS NULL THEN 'NOSOURCE'
         WHEN styp = 'VARCHAR' THEN CASE json_extract_string(sval, '$')
              WHEN '' THEN 'BLANK' WHEN '{}' THEN 'NOSOURCE' WHEN '8' THEN 'EIGHT'
              ELSE 'OTHER' END
         WHEN styp IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CASE WHEN CAST(sval AS DOUBLE) = 8 THEN 'EIGHT' ELSE 'OTHER' END
         ELSE 'OTHER' END AS cls,
    typ = 'OBJECT' AS is_object
  FROM key_sources),
classes AS (
  SELECT n._rid, n.ID,
    u._rid IS NOT NULL AND coalesce(bool_and(kc.is_object), true) AS usable,
    n.AllocateMatchInfoJson IS NULL OR n.AllocateMatchInfoJson = '' AS no_text,
    coalesce(max(CASE WHEN kc.k = 'allocation' THEN kc.cls END),
             CASE WHEN max(CASE WHEN kc.k = 'allocation' THEN 1 END) IS NULL THEN 'BLANK' END) AS a_cls,
    coalesce(max(CASE WHEN kc.k = 'previousAllocation' THEN kc.cls END),
             CASE WHEN max(CASE WHEN kc.k = 'previousAllocation' THEN 1 END) IS NULL THEN 'BLANK' END) AS p_cls,
    coalesce(max(CASE WHEN kc.k = 'match' THEN kc.cls END),
             CASE WHEN max(CASE WHEN kc.k = 'match' THEN 1 END) IS NULL THEN 'BLANK' END) AS m_cls
  FROM numbered n
  LEFT JOIN usable_json u ON u._rid = n._rid
  LEFT JOIN key_classes kc ON kc._rid = n._rid
  GROUP BY n._rid, n.ID, u._rid, n.AllocateMatchInfoJson),
statuses AS (
  SELECT _rid, ID,
    CASE WHEN no_text THEN 'unknown'
         WHEN NOT usable THEN 'invalid'
         WHEN m_cls IN ('EIGHT', 'OTHER') THEN 'unknown'
         WHEN a_cls IN ('BLANK', 'OTHER') THEN 'automatic'
         WHEN p_cls IN ('BLANK', 'EIGHT') THEN 'manual'
         ELSE 'manual_previousAllocation' END AS status
  FROM classes)"""

_VALID_CREATED = """(syscreated IS NOT NULL
  AND regexp_full_match(syscreated, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{3})?')
  AND try_strptime(substr(syscreated, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL)"""

# Usable notes with their status, cleaned transit flag and note type.
_TYPED = f"""typed AS (
  SELECT n.*, s.status, coalesce(n.InTransit, false) AS transit,
    CASE WHEN n.HasGLAccountSuggestionsCommunity IS TRUE THEN 'Target'
         WHEN n.syscreated <= '2018-09-27' THEN 'Unknown'
         WHEN s.status = 'manual' AND n.HasGLAccountSuggestions IS FALSE THEN 'Target'
         ELSE 'NonTarget' END AS NoteType
  FROM numbered n JOIN statuses s ON s._rid = n._rid
  WHERE {_VALID_CREATED.replace('syscreated', 'n.syscreated')})"""

_SETTLED = """settled AS (SELECT * FROM typed WHERE NOT transit)"""

_ELIGIBLE = """eligible AS (
  SELECT * FROM settled
  WHERE ExactRGSCode IS NOT NULL AND ExactRGSCode <> 'BLimKruSto'
    AND ExactRGSCode_sysmodified IS NOT NULL AND ExactRGSCode_sysmodified > '2019')"""


def _masks_cte(months: int) -> str:
    return f"""spine AS (SELECT DISTINCT substr(syscreated, 1, 7) AS month FROM settled),
bounds AS (
  SELECT month,
    last_day(CAST(CAST(month || '-01' AS DATE) - INTERVAL {30 * months} DAY AS DATE)) AS lower,
    last_day(CAST(month || '-01' AS DATE)) AS mask_key,
    CAST(CAST(month || '-01' AS DATE) + INTERVAL 1 MONTH AS DATE) AS upper
  FROM spine),
masks AS (
  SELECT e.Division, list_sort(list_distinct(list(e.ExactRGSCode))) AS ActiveRGS,
    strftime(b.mask_key, '%Y-%m-%d') AS year_month
  FROM bounds b JOIN eligible e
    ON CAST(substr(e.syscreated, 1, 10) AS DATE) >= b.lower
   AND CAST(substr(e.syscreated, 1, 10) AS DATE) < b.upper
  WHERE e.Division IS NOT NULL
  GROUP BY e.Division, b.mask_key)"""


_CLASSIFIED = [_NUMBERED, _KEY_VALUES, _TYPED]
_BASE = _CLASSIFIED + [_SETTLED, _ELIGIBLE]

ALLOCATION_STATUS_SQL = _with(_NUMBERED, _KEY_VALUES) + "SELECT ID, status FROM statuses"

ALLOCATION_SOURCES_SQL = _with(_NUMBERED, _KEY_VALUES) + """SELECT ID,
  CASE WHEN usable AND NOT no_text THEN a_cls END AS allocation_class,
  CASE WHEN usable AND NOT no_text THEN p_cls END AS previous_class,
  CASE WHEN usable AND NOT no_text THEN m_cls END AS match_class
FROM classes"""

NOTE_TYPE_SQL = _with(*_CLASSIFIED) + "SELECT ID, status, NoteType FROM typed"

QUARANTINED_NOTES_SQL = _with(_NUMBERED, _KEY_VALUES) + f"""SELECT n.ID,
  CASE WHEN NOT {_VALID_CREATED.replace('syscreated', 'n.syscreated')} THEN 'bad_syscreated'
       ELSE 'bad_json' END AS problem
FROM numbered n JOIN statuses s ON s._rid = n._rid
WHERE NOT {_VALID_CREATED.replace('syscreated', 'n.syscreated')} OR s.status = 'invalid'"""

EDA_NOTES_SQL = _with(*_CLASSIFIED) + """SELECT ID, Division, AmountFC, ImportNote,
  AccountBankAccount, syscreated, EntryDate, GLAccountID, RGSCode, ExactRGSCode,
  ExactRGSCode_sysmodified, transit AS InTransit, NoteType,
  substr(syscreated, 1, 4) AS syscreated_year, substr(syscreated, 6, 2) AS syscreated_month
FROM typed"""

SETTLED_NOTES_SQL = _with(*_CLASSIFIED, _SETTLED) + """SELECT ID, Division, syscreated,
  ExactRGSCode, ExactRGSCode_sysmodified, NoteType,
  substr(syscreated, 1, 4) AS syscreated_year, substr(syscreated, 6, 2) AS syscreated_month
FROM settled"""

LABELLED_NOTES_SQL = _with(*_BASE) + """SELECT ID, Division, syscreated, ExactRGSCode,
  ExactRGSCode_sysmodified FROM eligible"""

MONTH_SPINE_SQL = _with(*_CLASSIFIED, _SETTLED) + """SELECT substr(syscreated, 1, 7) AS month,
  count(*) AS rows FROM settled GROUP BY 1 ORDER BY 1"""

MONTH_BOUNDS_SQL = _with(*_BASE, _masks_cte(MONTHS)) + """SELECT month,
  strftime(lower, '%Y-%m-%d') AS lower, strftime(mask_key, '%Y-%m-%d') AS mask_key,
  strftime(upper, '%Y-%m-%d') AS upper FROM bounds"""

LOOKBACK_ROWS_SQL = _with(*_BASE) + f"""SELECT ID, Division, syscreated, ExactRGSCode
FROM eligible,
  (SELECT last_day(CAST(DATE '{LOOKBACK_MONTH}-01' - INTERVAL {30 * MONTHS} DAY AS DATE)) AS lower,
          CAST(DATE '{LOOKBACK_MONTH}-01' + INTERVAL 1 MONTH AS DATE) AS upper) b
WHERE substr(syscreated, 1, 10) >= strftime(b.lower, '%Y-%m-%d')
  AND substr(syscreated, 1, 10) < strftime(b.upper, '%Y-%m-%d')"""

ACTIVE_CODE_MASKS_SQL = _with(*_BASE, _masks_cte(MONTHS)) + \
    "SELECT Division, ActiveRGS, year_month FROM masks"

MASK_SNAPSHOT_STORE_SQL = ACTIVE_CODE_MASKS_SQL

_PRIOR = """prior AS (
  SELECT e.*, strftime(CAST(substr(e.syscreated, 1, 7) || '-01' AS DATE) - INTERVAL 1 DAY,
                       '%Y-%m-%d') AS mask_month
  FROM eligible e)"""

ATTACH_PRIOR_MASK_SQL = _with(*_BASE, _masks_cte(MONTHS), _PRIOR) + """SELECT p.ID, p.Division,
  p.syscreated, p.mask_month, coalesce(m.ActiveRGS, CAST([] AS VARCHAR[])) AS ActiveRGS
FROM prior p LEFT JOIN masks m ON m.Division = p.Division AND m.year_month = p.mask_month"""

_TRAINING = f"""training AS (
  SELECT p.ID, p.Division, p.ImportNote, p.AmountFC,
    '[' || coalesce(array_to_string(m.ActiveRGS, ', '), '') || ']' AS ActiveRGS,
    p.ExactRGSCode, p.syscreated, p.EntryDate, p.NoteType,
    substr(p.syscreated, 1, 7) AS year_month
  FROM prior p LEFT JOIN masks m ON m.Division = p.Division AND m.year_month = p.mask_month
  WHERE p.syscreated >= '{PERIOD_START}' AND p.syscreated < '{PERIOD_END}')"""

TRAINING_SET_SQL = _with(*_BASE, _masks_cte(MONTHS), _PRIOR, _TRAINING) + \
    "SELECT * FROM training"

PUBLISH_TRAINING_DATASETS_SQL = TRAINING_SET_SQL

MASK_LABEL_COVERAGE_SQL = _with(*_BASE, _masks_cte(MONTHS), _PRIOR, _TRAINING) + """SELECT
  year_month, count(*) AS rows,
  count(*) FILTER (WHERE list_contains(string_split(substr(ActiveRGS, 2, length(ActiveRGS) - 2), ', '),
                                       ExactRGSCode)) AS label_in_mask,
  count(*) FILTER (WHERE ActiveRGS = '[]') AS empty_mask,
  count(*) FILTER (WHERE list_contains(string_split(substr(ActiveRGS, 2, length(ActiveRGS) - 2), ', '),
                                       ExactRGSCode)) / count(*) AS share_in_mask
FROM training GROUP BY year_month"""

EDA_PARTITION_COUNTS_SQL = _with(*_CLASSIFIED) + """SELECT transit AS InTransit,
  substr(syscreated, 1, 4) AS syscreated_year, substr(syscreated, 6, 2) AS syscreated_month,
  count(*) AS rows FROM typed GROUP BY 1, 2, 3"""

DIVISION_CODE_HISTORY_SQL = _with(*_BASE) + """SELECT Division,
  list_sort(list_distinct(list(ExactRGSCode))) AS codes,
  min(substr(syscreated, 1, 7)) AS first_month, max(substr(syscreated, 1, 7)) AS last_month,
  count(*) AS n_rows
FROM eligible WHERE Division IS NOT NULL GROUP BY Division"""

MASK_SIZE_BY_MONTH_SQL = _with(*_BASE, _masks_cte(MONTHS)) + """SELECT year_month,
  count(*) AS divisions, avg(len(ActiveRGS)) AS avg_codes, CAST(max(len(ActiveRGS)) AS BIGINT) AS max_codes
FROM masks GROUP BY year_month"""

CODE_CHURN_SQL = _with(*_BASE, _masks_cte(MONTHS)) + """SELECT c.Division, c.year_month,
  list_sort(list_filter(c.ActiveRGS, lambda x: NOT list_contains(coalesce(p.ActiveRGS, CAST([] AS VARCHAR[])), x))) AS new_codes,
  list_sort(list_filter(coalesce(p.ActiveRGS, CAST([] AS VARCHAR[])), lambda x: NOT list_contains(c.ActiveRGS, x))) AS dropped_codes
FROM masks c LEFT JOIN masks p ON p.Division = c.Division
  AND p.year_month = strftime(CAST(date_trunc('month', CAST(c.year_month AS DATE)) - INTERVAL 1 DAY AS DATE), '%Y-%m-%d')"""

MASK_STABILITY_SQL = _with(*_BASE, _masks_cte(MONTHS)) + """SELECT p.Division, p.following AS year_month,
  len(p.ActiveRGS) AS previous_codes,
  len(list_filter(p.ActiveRGS, lambda x: list_contains(coalesce(c.ActiveRGS, CAST([] AS VARCHAR[])), x))) AS kept_codes,
  kept_codes / previous_codes AS kept_share
FROM (SELECT *, strftime(last_day(CAST(year_month AS DATE) + INTERVAL 1 DAY), '%Y-%m-%d') AS following FROM masks) p
LEFT JOIN masks c ON c.Division = p.Division AND c.year_month = p.following
WHERE substr(p.following, 1, 7) IN (SELECT substr(syscreated, 1, 7) FROM settled)"""

TRAINING_STATISTICS_SQL = _with(*_BASE, _masks_cte(MONTHS), _PRIOR, _TRAINING) + """SELECT
  strftime(current_date, '%Y-%m-%d') AS Timestamp, 'svc-notes-etl' AS Username,
  'NotesLedger' AS ProjectName, Variable, Value FROM (
  SELECT 'Size of training set' AS Variable, CAST(count(*) AS VARCHAR) AS Value FROM training
    HAVING count(*) > 0
  UNION ALL SELECT 'Number of unique divisions', CAST(count(DISTINCT coalesce(CAST(Division AS VARCHAR), '<null>')) AS VARCHAR)
    FROM training HAVING count(*) > 0
  UNION ALL SELECT 'Number of unique ExactRGSCodes', CAST(count(DISTINCT coalesce('=' || ExactRGSCode, '<null>')) AS VARCHAR)
    FROM training HAVING count(*) > 0
  UNION ALL SELECT 'Starting date of data', substr(min(syscreated), 1, 10) FROM training HAVING count(*) > 0
  UNION ALL SELECT 'End date of data', substr(max(syscreated), 1, 10) FROM training HAVING count(*) > 0
  UNION ALL SELECT 'Number of records in training set for ' || substr(syscreated, 1, 7),
    CAST(count(*) AS VARCHAR) FROM training GROUP BY substr(syscreated, 1, 7))"""
