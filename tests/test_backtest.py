"""Backtests see only the past, keep the last model that passed and beat the most frequent codes."""

from __future__ import annotations

import os

import pytest

from ledgerflow.operators.backtest import backtest_months, retraining_backtest
from ledgerflow.plans import model_jobs
from tables import data_dir


def test_months_need_all_months_before_them():
    present = {"2019-11", "2019-12", "2020-01", "2020-02", "2020-04", "2020-05", "2020-06", "2020-07"}
    assert backtest_months(present, 3) == {"2020-01": "2019-11", "2020-02": "2019-12", "2020-06": "2020-04", "2020-07": "2020-05"}


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up notes: the code follows from the word, but in March all words change their code."""
    codes = {"rent": "A", "fuel": "B", "wage": "C", "tax": "D", "food": "E"}
    turned = dict(zip(codes, "BCDEA", strict=True))
    data = [(k, k % 3, f"{word} {k}", (turned if month == 3 else codes)[word], f"2020-{month:02d}")
            for month in range(1, 6) for k, word in enumerate(list(codes) * 12)]
    return spark.createDataFrame(data, "ID long, Division long, ImportNote string, ExactRGSCode string, year_month string").persist()


def test_models_beat_the_most_frequent_codes(spark):
    root = os.path.join(data_dir(), "sf0.01")
    data = model_jobs._period_rows(spark, root).toPandas()
    hits = total = 0
    found = model_jobs.retraining_backtest_job(spark, root).collect()
    for row in found:
        before = data[(data.year_month < row.year_month) & (data.year_month >= backtest_months(set(data.year_month), 7)[row.year_month])]
        top = lambda codes: sorted(codes.value_counts().items(), key=lambda item: (-item[1], item[0]))[:3]
        own, overall = {key: [code for code, _ in top(group)] for key, group in before.groupby("Division").ExactRGSCode}, top(before.ExactRGSCode)
        for note in data[data.year_month == row.year_month].itertuples():
            hits += note.ExactRGSCode in (own.get(note.Division, []) + [code for code, _ in overall])[:3]
            total += 1
    assert total == sum(row.rows for row in found) > 0
    assert sum(row.top3 * row.rows for row in found) >= hits
