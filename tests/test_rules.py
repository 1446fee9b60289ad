"""Hand-built edge cases for classification, masks, the training set and the alarm rule.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerflow.functions.allocation import with_allocation
from ledgerflow.operators import classify, masks, monitor, training
from ledgerflow.sources.tables import NOTE_COLUMNS, NOTE_SCHEMA

ALLOCATION_CASES = [
    (None, "unknown"),
    ("", "unknown"),
    ("{}", "automatic"),
    ('{"allocation":{"source":8}}', "manual"),
    ('{"allocation":{"source":"8"},"match":{}}', "manual"),
    ('{"allocation":{}}', "manual"),
    ('{"allocation":{"source":3}}', "automatic"),
    ('{"allocation":{"source":8},"match":{"source":2}}', "unknown"),
    ('{"allocation":{"source":8},"previousAllocation":{"source":3}}', "manual_previousAllocation"),
    ('{"allocation":{"source":8},"previousAllocation":{"source":"8"}}', "manual"),
    ('{"allocation":{"source":8},"previousAllocation":{}}', "manual_previousAllocation"),
    ('{"allocation":{"source":null}}', "automatic"),
    ('{"allocation":{"source":8},"match":{"source":null}}', "unknown"),
    ('{"allocation":{"source":8},"previousAllocation":{"source":null}}', "manual_previousAllocation"),
    ('{"allocation":{"source":8.0}}', "manual"),
    ('{"allocation":{"source":"8.0"}}', "automatic"),
    ('{"allocation":{"source":{}}}', "automatic"),
    ('{"allocation":{"source":""}}', "automatic"),
    ('{"allocation":null}', "invalid"),
    ("[1]", "invalid"),
    ("{oops", "invalid"),
    (" ", "invalid"),
    ('{"allocation":{"source":3},"allocation":{"source":8}}', "manual"),
    ('{"Allocation":{"source":8}}', "automatic"),
    ('{"allocation":{"source":"{}"}}', "manual"),
    ('{"allocation":{"source":8},"match":[]}', "invalid"),
]


def test_allocation_status_truth_table(spark):
    df = spark.createDataFrame([(i, j) for i, (j, _) in enumerate(ALLOCATION_CASES)],
                               "i int, j string")
    got = {r["i"]: r["status"] for r in with_allocation(df, "j").collect()}
    assert got == {i: status for i, (_, status) in enumerate(ALLOCATION_CASES)}


def test_allocation_classes(spark):
    cases = [('{"allocation":{"source":""},"previousAllocation":{},"match":{"source":"{}"}}',
              ("BLANK", "NOSOURCE", "NOSOURCE")),
             ('{"allocation":{"source":8.0},"previousAllocation":{"source":"8"}}',
              ("EIGHT", "EIGHT", "BLANK")),
             ('{"allocation":{"source":[8]},"match":{"source":null}}', ("OTHER", "BLANK", "OTHER")),
             ('{"allocation":null}', (None, None, None)),
             ("", (None, None, None))]
    df = spark.createDataFrame([(i, j) for i, (j, _) in enumerate(cases)], "i int, j string")
    rows = with_allocation(df, "j").collect()
    got = {r["i"]: (r["allocation_class"], r["previous_class"], r["match_class"]) for r in rows}
    assert got == {i: classes for i, (_, classes) in enumerate(cases)}


def _note(**values):
    row = dict.fromkeys(NOTE_COLUMNS)
    row.update(values)
    return tuple(row[c] for c in NOTE_COLUMNS)


def test_note_type_rules(spark):
    manual = '{"allocation":{"source":8}}'
    rows = [  # (json, suggested, community, created, expected)
        ("[1]", True, True, "2017-01-01 00:00:00.000", "Target"),
        (manual, False, False, "2018-09-26 23:59:59.999", "Unknown"),
        (manual, False, None, "2018-09-27 00:00:00.000", "Target"),
        (manual, None, False, "2019-01-01 00:00:00.000", "NonTarget"),
        (manual, True, False, "2019-01-01 00:00:00.000", "NonTarget"),
        ('{"allocation":{"source":8},"previousAllocation":{"source":3}}', False, False,
         "2019-01-01 00:00:00.000", "NonTarget"),
        ('{"allocation":{"source":3}}', False, False, "2019-01-01 00:00:00.000", "NonTarget"),
        ('{"allocation":{"source":8},"match":{"source":2}}', False, False,
         "2019-01-01 00:00:00.000", "NonTarget"),
    ]
    notes = spark.createDataFrame(
        [_note(ID=i, AllocateMatchInfoJson=j, HasGLAccountSuggestions=s,
               HasGLAccountSuggestionsCommunity=c, syscreated=t)
         for i, (j, s, c, t, _) in enumerate(rows)], NOTE_SCHEMA)
    got = {r["ID"]: r["NoteType"] for r in classify.note_types(notes).collect()}
    assert got == {i: expected for i, (*_, expected) in enumerate(rows)}


def test_bad_creation_times_are_quarantined(spark):
    times = ["2019-02-30 10:00:00", "2019-01-01", "2019-01-01 24:00:00.000",
             "2019-01-01 10:00:00.00", None, "2019-01-01 10:00:00", "2019-01-01 10:00:00.123"]
    notes = spark.createDataFrame([_note(ID=i, syscreated=t) for i, t in enumerate(times)],
                                  NOTE_SCHEMA)
    bad = {r["ID"] for r in classify.quarantined_notes(notes).collect()}
    assert bad == {0, 1, 2, 3, 4}


@pytest.mark.parametrize("month,n,expected", [
    ("2019-03", 12, ("2018-03-31", "2019-03-31", "2019-04-01")),
    ("2020-02", 12, ("2019-02-28", "2020-02-29", "2020-03-01")),
    ("2019-02", 1, ("2019-01-31", "2019-02-28", "2019-03-01")),
    ("2019-03", 1, ("2019-01-31", "2019-03-31", "2019-04-01")),
    ("2019-12", 0, ("2019-12-31", "2019-12-31", "2020-01-01")),
])
def test_month_bounds(spark, month, n, expected):
    assert masks.single_month_bounds(month, n) == expected
    spine = spark.createDataFrame([(month, 1)], "month string, rows bigint")
    row = masks.month_bounds(spine, n).first()
    assert (row["lower"], row["mask_key"], row["upper"]) == expected


# (ID, Division, created day, label, modified day, in transit)
MASK_CASE = [
    (1, 1, "2018-03-30", "A", "2019-01-01", False),
    (2, 1, "2018-03-31", "B", "2019-01-01", False),
    (3, 1, "2019-03-01", "C", "2019-10-01", None),
    (4, 1, "2019-04-01", "D", "2019-10-01", False),
    (5, 1, "2019-05-05", "F", "2019-10-01", True),
    (6, 1, "2019-06-10", "E", "2019-10-01", False),
    (7, 2, "2019-04-02", "A", "2019-10-01", False),
    (8, None, "2019-03-20", "A", "2019-10-01", False),
    (9, None, "2019-04-03", "B", "2019-10-01", False),
    (10, 1, "2019-03-16", "BLimKruSto", "2019-10-01", False),
    (11, 1, "2018-12-17", "G", "2018-12-31", False),
    (12, 2, "2019-07-04", None, "2019-10-01", False),
    (13, 1, "2019-08-01", "A", "2019-10-01", False),
    (14, 1, "2019-09-01", "A", "2019-10-01", False),
]


def _mask_case_notes(spark):
    return spark.createDataFrame(
        [_note(ID=i, Division=d, syscreated=f"{c} 00:00:00.000", ExactRGSCode=label,
               ExactRGSCode_sysmodified=f"{m} 00:00:00.000", InTransit=t)
         for i, d, c, label, m, t in MASK_CASE], NOTE_SCHEMA)


def test_training_set_mask_cases(spark):
    result = training.training_set(_mask_case_notes(spark), 12, "2019-03-01", "2019-09-01")
    got = {r["ID"]: r["ActiveRGS"] for r in result.collect()}
    assert got == {3: "[]", 4: "[B, C]", 6: "[]", 7: "[]", 8: "[]", 9: "[]", 13: "[C, D, E]"}
    assert result.select("Division").distinct().count() == 3


def test_failure_alarm_transitions(spark):
    times = ["00:00:10", "00:00:59", "00:01:00", "00:03:30"]
    events = spark.createDataFrame(
        [(i, "wf", f"run{i}", "FAILED", dt.datetime.fromisoformat(f"2021-01-01T{t}+00:00"),
          dt.datetime.fromisoformat(f"2021-01-01T{t}+00:00"), "boom")  # made-up failures
         for i, t in enumerate(times)],
        "event_id bigint, state_machine string, execution_id string, status string, "
        "event_time timestamp, received_at timestamp, cause string")
    windows = monitor.failure_windows(monitor.distinct_events(events))
    assert sorted((r["window_start"].strftime("%H:%M"), r["failures"])
                  for r in windows.collect()) == [("00:00", 2), ("00:01", 1), ("00:03", 1)]
    transitions = sorted((r["transition_time"].strftime("%H:%M"), r["state"])
                         for r in monitor.alarm_transitions(windows).collect())
    assert transitions == [("00:00", "ALARM"), ("00:02", "OK"), ("00:03", "ALARM"),
                           ("00:04", "OK")]
    episodes = monitor.alarm_episodes(windows).collect()
    assert sorted((e["windows"], e["failures"]) for e in episodes) == [(1, 1), (2, 3)]
