"""Replaying the retraining of the classifier over past months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators import features, model
from ledgerflow.operators.requests import MIN_TOP1, MIN_TOP3

SCHEMA = "year_month string, rows bigint, top1 double, top3 double, passed boolean, served_month string"


def backtest_months(present: set[str], n: int) -> dict[str, str]:
    """Each month whose ``n`` - 1 calendar months before it all hold rows, with the first of these."""
    found = {}
    for month in sorted(present):
        before = {features.first_recent_month(month, k) for k in range(2, n + 1)}
        if before <= present:
            found[month] = min(before)
    return found


def retraining_backtest(rows: DataFrame, store: model.ModelStore, n: int = features.RECENT_MONTHS,
                        min_top1: float = MIN_TOP1, min_top3: float = MIN_TOP3) -> DataFrame:
    """Fit a model for every month on the ``n`` - 1 months before, gate it on the month, and serve it if it passes.

    ``rows`` are training rows with their ``year_month``. A month's model is drawn
    and fitted from the months before it alone, so later rows never change it.
    Models that pass are stored as versions; after a failed month the last one
    that passed stays served.
    """
    present = {row.year_month for row in rows.select("year_month").distinct().collect()}
    served, found = None, []
    for month, first in backtest_months(present, n).items():
        fitted = model.fit_term_classifier(rows.where((F.col("year_month") >= first) & (F.col("year_month") < month)))
        held_out = rows.where(F.col("year_month") == month)
        gate = model.accuracy_gate(held_out, model.score_notes(fitted, features.note_pairs(held_out), 3), min_top1, min_top3).first()
        if gate["passed"]:
            store.promote(store.save(fitted))
            served = month
        found.append((month, gate["rows"], gate["top1"], gate["top3"], gate["passed"], served))
    return rows.sparkSession.createDataFrame(found, SCHEMA)
