"""Histories by key against plain searches, with one key that holds most rows."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.history import code_mix_drift, label_timeline, labels_at, previous_codes

START = dt.datetime(2019, 11, 5)


@pytest.fixture(scope="module")
def notes(spark):
    """Made-up notes of a few wordings, most of them in division 1, many created at the same time."""
    pick = random.Random(4)
    texts = ["Rent 12", "rent", " RENT\t7 ", "rent é", "fuel", "12 34", "", None]
    rows = [(k, pick.choice([1, 1, 1, 2, None]), pick.choice(texts), str(START + dt.timedelta(hours=6 * pick.randrange(2_000))),
             pick.choice("ABCD")) for k in range(900)]
    rows += rows[:40]
    return rows, spark.createDataFrame(rows, "ID long, Division long, ImportNote string, syscreated string, ExactRGSCode string").repartition(4)


def test_previous_code_equals_plain_search(notes):
    rows, table = notes
    words = [re.sub(r"[0-9\s]", "", (text or "").lower()) for _, _, text, _, _ in rows]
    wanted = []
    for (key, division, _, created, code), word in zip(rows, words, strict=True):
        before = [(other[3], other[4]) for other, w in zip(rows, words, strict=True)
                  if division is not None and word and other[1] == division and w == word and other[3] < created]
        latest = max((time for time, _ in before), default=None)
        wanted.append((key, division, created, code, min((c for time, c in before if time == latest), default=None)))
    assert sorted(map(str, wanted)) == sorted(str(tuple(row)) for row in previous_codes(table).collect())


def test_timeline_has_no_gaps_in_any_order(spark):
    pick = random.Random(6)
    edits = [(k, 1 if k % 3 else k, START + dt.timedelta(days=pick.randrange(900)), pick.choice(["A", "A ", "B", None])) for k in range(400)]
    edits += edits[:50] + [(401, 1, edits[1][2], "Z")]
    last = {}
    for edit, key, time, label in edits:
        last[key, time] = max(last.get((key, time), (-1, "", None)), (edit, label or "", label))
    found = None
    for parts in (1, 5):
        pick.shuffle(edits)
        table = spark.createDataFrame(edits, "edit_id long, ID long, edited_at timestamp, new_label string").repartition(parts)
        periods = label_timeline(table)
        rows = sorted(map(tuple, periods.collect()), key=lambda row: (row[0], row[2]))
        assert found in (None, rows)
        found = rows
    for row, after in zip(found, found[1:] + [(None,) * 4], strict=True):
        assert row[3] == (after[2] if after[0] == row[0] else None)
        assert after[0] != row[0] or after[1] != row[1]
    moment = START + dt.timedelta(days=400)
    current = {key: max((time, label) for (k, time), (_, _, label) in last.items() if k == key and time <= moment)[1]
               for key in {k for k, time in last if time <= moment}}
    at = {row.ID: row.label for row in labels_at(periods, F.lit(moment)).collect()}
    assert at == {key: label for key, label in current.items() if label is not None}


def test_drift_over_missing_months(spark):
    rows = [("2020-01-05", "A")] * 2 + [("2020-03-05", "A"), ("2020-03-06", "B")] + [("2020-09-01", "B")] + [("2021-09-01", "B")]
    table = spark.createDataFrame(rows, "syscreated string, ExactRGSCode string")
    found = sorted(map(tuple, code_mix_drift(table, 7).collect()))
    assert found == [("2020-01", 2, 2, None), ("2020-03", 2, 1, 0.5), ("2020-09", 1, 0, 0.5), ("2021-09", 1, 1, None)]
