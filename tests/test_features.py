"""Term counts of notes over a vocabulary."""

from __future__ import annotations

from ledgerflow.operators import features


def test_frequent_tokens_are_broadcast_and_rare_ones_joined(spark, monkeypatch):
    monkeypatch.setattr(features, "COMMON_TOKENS", 2, raising=False)
    pairs = spark.createDataFrame([(1, "Rent may RENT 77"), (None, "rent"), (2, None), (3, "77 unknown")], "ID long, ImportNote string")
    vocabulary = spark.createDataFrame([("rent", 0), ("may", 1), ("77", 2), ("june", 3)], "token string, vocab_index int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = features.vectorize_long(pairs, vocabulary)
        assert "BroadcastHashJoin" in found._jdf.queryExecution().toString()
        assert sorted(map(tuple, found.collect()), key=str) == [
            (1, "Rent may RENT 77", 0, 2), (1, "Rent may RENT 77", 1, 1), (1, "Rent may RENT 77", 2, 1),
            (3, "77 unknown", 2, 1), (None, "rent", 0, 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
