"""Approximate reports against brute force: distinct-account estimates within
their error bound, and quantiles that are amounts of the group at a rank
within 1% of the exact one."""

import math
from collections import defaultdict

import pytest

from ledgerflow.operators.reports import approx_cost_quantiles, approx_distinct_accounts_by_company
from ledgerflow.sources.tables import TableFolder


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_distinct_estimates(spark, request, folder):
    ledger = TableFolder(spark, request.getfixturevalue(folder)).ledger()
    exact = defaultdict(set)
    for r in ledger.select("Company_name", "Account_number").collect():
        exact[r.Company_name].add(r.Account_number)
    est = {r.Company_name: r.accounts_estimate for r in approx_distinct_accounts_by_company(ledger).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k] - len(v)) / len(v) for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_quantile_ranks(spark, request, folder):
    ledger = TableFolder(spark, request.getfixturevalue(folder)).ledger()
    groups = defaultdict(list)
    for r in ledger.select("GL_Category", "Cost").collect():
        groups[r.GL_Category].append(r.Cost)
    got = {r.GL_Category: r for r in approx_cost_quantiles(ledger).collect()}
    assert set(got) == set(groups)
    for cat, values in groups.items():
        values.sort()
        n = len(values)
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = getattr(got[cat], field)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (cat, field, value)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (cat, field)
