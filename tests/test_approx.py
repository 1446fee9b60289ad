"""Approximate reports checked against exact brute-force answers within their tolerances."""

from __future__ import annotations

import math

import pytest

from compare import duck
from ledgerflow.operators import approx
from ledgerflow.plans import approx_jobs
from ledgerflow.plans.training_sql import _BASE, _with

ELIGIBLE = _with(*_BASE)


@pytest.fixture(params=["tables_root", "odd_root"])
def root(request):
    return request.getfixturevalue(request.param)


def test_divisions_per_code_within_five_percent_and_exact_when_small(spark, root):
    got = {r["ExactRGSCode"]: r["divisions"]
           for r in approx_jobs.approx_divisions_per_code_job(spark, root).collect()}
    exact = dict(duck(root).execute(ELIGIBLE + """SELECT ExactRGSCode, count(DISTINCT Division)
        FROM eligible WHERE Division IS NOT NULL GROUP BY 1""").fetchall())
    assert got.keys() == exact.keys()
    for code, n in exact.items():
        if n <= 20:
            assert got[code] == n, code
        else:
            assert abs(got[code] - n) <= 0.05 * n, code


def test_amount_quantiles_within_one_percent_of_rank(spark, root):
    got = {r["ExactRGSCode"]: r for r in
           approx_jobs.approx_amount_quantiles_by_code_job(spark, root).collect()}
    rows = duck(root).execute(ELIGIBLE + """SELECT ExactRGSCode, list(AmountFC ORDER BY AmountFC)
        FROM eligible WHERE AmountFC IS NOT NULL GROUP BY 1""").fetchall()
    assert len(rows) == len(got)
    for code, values in rows:
        n = len(values)
        r = got[code]
        assert r["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            allowed = values[max(target - slack, 1) - 1:min(target + slack, n)]
            assert r[name] in allowed, (code, name)


def test_heavy_codes_bounds(spark, root):
    got = {r["ExactRGSCode"]: r["uses"] for r in
           approx_jobs.approx_heavy_codes_job(spark, root).collect()}
    counts = dict(duck(root).execute(
        ELIGIBLE + "SELECT ExactRGSCode, count(*) FROM eligible GROUP BY 1").fetchall())
    total = sum(counts.values())
    for code, n in counts.items():
        if n >= 0.011 * total:
            assert code in got
        if n < 0.009 * total:
            assert code not in got
    for code, uses in got.items():
        assert abs(uses - counts[code]) <= 0.001 * total


def test_distinct_tokens_per_month(spark, root):
    got = {r["month"]: r["tokens"] for r in
           approx_jobs.approx_distinct_tokens_per_month_job(spark, root).collect()}
    exact = dict(duck(root).execute("""
        WITH usable AS (SELECT * FROM bank_notes WHERE syscreated IS NOT NULL
          AND regexp_full_match(syscreated, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{3})?')
          AND try_strptime(substr(syscreated, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
        SELECT substr(syscreated, 1, 7), count(DISTINCT t) FROM (
          SELECT syscreated, unnest(CASE WHEN len(toks) = 0 THEN [NULL] ELSE toks END) AS t FROM (
            SELECT syscreated, list_filter(regexp_split_to_array(lower(coalesce(ImportNote, '')), '\\s+'),
                                           lambda x: x <> '') AS toks FROM usable))
        GROUP BY 1""").fetchall())
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        if n <= 20:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= 0.05 * n


def test_stratified_sample_sizes_and_no_repeats(spark, root):
    sample = approx_jobs.division_stratified_sample_job(spark, root).collect()
    again = approx_jobs.division_stratified_sample_job(spark, root).collect()
    assert sorted(map(tuple, sample)) == sorted(map(tuple, again))
    per_division = {}
    for r in sample:
        per_division[r["Division"]] = per_division.get(r["Division"], 0) + 1
    available = dict(duck(root).execute(ELIGIBLE + """SELECT Division, count(*) FROM eligible
        WHERE Division IS NOT NULL GROUP BY 1""").fetchall())
    assert per_division.keys() == available.keys()
    for division, n in available.items():
        k = per_division[division]
        assert k >= 1
        assert abs(k - 0.1 * n) <= max(3, 3 * math.sqrt(0.1 * n)), division
    # No input row is drawn more often than it occurs.
    occurrences = {}
    for row in duck(root).execute(ELIGIBLE + """SELECT ID, Division, syscreated, ExactRGSCode,
            ExactRGSCode_sysmodified FROM eligible WHERE Division IS NOT NULL""").fetchall():
        occurrences[row] = occurrences.get(row, 0) + 1
    drawn = {}
    for r in sample:
        drawn[tuple(r)] = drawn.get(tuple(r), 0) + 1
    assert all(drawn[k] <= occurrences.get(k, 0) for k in drawn)


def test_sample_does_not_depend_on_the_file_layout(spark, root):
    rows = approx_jobs.eligible(spark, root).select("ID", "Division", "syscreated")
    one, many = (sorted(map(tuple, approx.stratified_sample(rows.repartition(n)).collect())) for n in (1, 16))
    assert one and one == many
