"""Samples keep their size on tables of any length."""

from __future__ import annotations

import pytest

from ledgerflow.functions.samples import hash_limit


@pytest.mark.parametrize("total", [1, 999, 10_000, 50_000_000_000, 10 ** 15])
def test_about_as_many_rows_as_wanted_are_drawn(total):
    share = (hash_limit(1_000, total) + 2 ** 63 + 1) / 2 ** 64
    assert share * total == pytest.approx(min(total, 1_000), rel=1e-3)


def test_empty_tables_have_a_limit():
    assert hash_limit(1_000, 0) == 2 ** 63 - 1
