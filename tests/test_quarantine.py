"""Rejected raw notes."""

from __future__ import annotations

from ledgerflow.operators.classify import quarantined_notes


def test_allocation_is_parsed_once(spark):
    # Made up for the test, the broken JSON included.
    rows = [(1, "2020-01-01 10:00:00", "{}"), (2, "2020-01-01 10:00:00", "{broken"), (2, "2020-01-01 10:00:00", "{broken"),
            (3, None, "{broken"), (4, "2020-01-01 10:00:00", None)]
    notes = spark.createDataFrame(rows, "ID long, syscreated string, AllocateMatchInfoJson string")
    found = quarantined_notes(notes)
    assert found.columns == [*notes.columns, "problem"]
    assert sorted((row.ID, row.problem) for row in found.collect()) == [(2, "bad_json"), (2, "bad_json"), (3, "bad_syscreated")]
    assert found._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson") == 1
