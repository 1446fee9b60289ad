"""Parsing and rejecting request batches, on bodies made up for the test."""

from __future__ import annotations

import datetime as dt

from ledgerflow.operators import requests

SENT = dt.datetime(2021, 1, 4, 12, 0, tzinfo=dt.timezone.utc)

# Made-up request bodies covering the awkward shapes callers send.
BODIES = {
    1: '[{"ReferenceId":"1","AmountFC":"12.5","ImportNote":"pay w3","MaxSuggestion":2,'
       '"ActiveRGS":["C03","C04","C03"]}]',
    2: '[{"ReferenceId":7,"AmountFC":"12,50","MaxSuggestion":"3","ActiveRGS":null},'
       ' 5, {"ReferenceId":"9","AmountFC":"","ImportNote":"caf\\u00e9","ActiveRGS":[]}]',
    3: '[{"ReferenceId":"4","AmountFC":-3.25,"MaxSuggestion":0,"ActiveRGS":["A",1,"B"]}',
    4: None,
    5: '{"ReferenceId":"1"}',
    6: '[]',
}


def _batches(spark):
    return spark.createDataFrame(
        [(rid, SENT, 10, "v1", body) for rid, body in BODIES.items()],
        "request_id bigint, sent_at timestamp, division bigint, endpoint string, body string")


def test_parse_requests_types_every_field(spark):
    rows = {(r["request_id"], r["item_index"]): r
            for r in requests.parse_requests(_batches(spark)).collect()}
    assert set(rows) == {(1, 0), (2, 0), (2, 2)}
    first = rows[(1, 0)]
    assert (first["reference_id"], first["amount"], first["ImportNote"], first["MaxSuggestion"],
            first["ActiveRGS"]) == ("1", 12.5, "pay w3", 2, ["C03", "C04", "C03"])
    odd = rows[(2, 0)]
    assert (odd["reference_id"], odd["amount"], odd["MaxSuggestion"], odd["ActiveRGS"]) == \
        (None, None, None, None)
    last = rows[(2, 2)]
    assert (last["reference_id"], last["amount"], last["ImportNote"], last["ActiveRGS"]) == \
        ("9", None, "café", [])


def test_request_rejects_name_every_problem(spark):
    got = {(r["request_id"], r["item_index"], r["problem"])
           for r in requests.request_rejects(_batches(spark)).collect()}
    assert got == {
        (2, 0, "no_reference"), (2, 0, "bad_amount"), (2, 0, "bad_max"),
        (2, 1, "not_object"),
        (2, 2, "bad_amount"), (2, 2, "bad_max"),
        (3, None, "bad_body"), (4, None, "bad_body"), (5, None, "bad_body"),
    }


def test_top_k_respects_allowed_codes_ties_and_limits(spark):
    items = requests.parse_requests(_batches(spark))
    scores = spark.createDataFrame(
        [(1, "1", "C04", 0.5), (1, "1", "C03", 0.5), (1, "1", "C03", 0.2), (1, "1", "X", 0.9),
         (1, "1", "C05", None), (2, "9", "Z", 0.1)],
        "request_id bigint, reference_id string, label string, score double")
    got = sorted((r["request_id"], r["rank"], r["label"], r["score"])
                 for r in requests.suggest_top_k(items, scores).collect())
    assert got == [(1, 1, "C03", 0.5), (1, 2, "C04", 0.5)]
