"""Hand-computed cases for the conformed ledger, the income statement drawn
from it, versions of restated balances, and causes of mismatches. All rows are
made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerflow.functions.dates import period_day
from ledgerflow.operators.causes import mismatch_causes
from ledgerflow.operators.conform import conformed_ledger, income_statement_yoy
from ledgerflow.operators.restatements import restatement_history
from ledgerflow.schemas import CHART_SCHEMA, GROUP_BALANCES_SCHEMA, LEDGER_SCHEMA

DAYS = {
    "03/31/2024": "2024-03-31", "3/1/2024": "2024-03-01", " 12/31/2023\t": "2023-12-31", "3/31/2024 00:00:00": "2024-03-31",
    "2024-02-29": "2024-02-29", "2023-06-30 00:00:00": "2023-06-30", "2023-06-30t23:59": "2023-06-30", "Q2 2023": "2023-06-30",
    "q4 2020": "2020-12-31", "Jun 2023": "2023-06-30", "FEB 2024": "2024-02-29", " feb 2023 ": "2023-02-28",
    "02/30/2024": None, "2023-02-29": None, "13/01/2024": None, "3/31/24": None, "2024-3-31": None, "Q5 2023": None, "Q2 23": None,
    "Juni 2023": None, "Foo 2023": None, "YTD": None, "": None, None: None, "03/31/2024 25:00": None, "03/31/2024x": None,
}


def test_every_form_of_a_period(spark):
    rows = spark.createDataFrame([(k,) for k in DAYS], "label string").select("label", period_day("label").alias("day")).collect()
    assert {r.label: r.day and r.day.isoformat() for r in rows} == DAYS


def test_companies_have_their_most_frequent_name(spark):
    labels = ["North", " north", "NORTH ", "NORTH", "north ", "south", "South", None, "ÉCOLE", "école", "école"]
    rows = [(40000 + k, name, "stale", Decimal(k), "Q1 2024", f"{k}.xlsx") for k, name in enumerate(labels)]
    chart = [(40000, "a", "Rent"), (40000, "a", "Fees"), (40001, "b", None), (40002, "c", "Rent")]
    found = conformed_ledger(spark.createDataFrame(rows, LEDGER_SCHEMA), spark.createDataFrame(chart, CHART_SCHEMA)).collect()
    found = {r.Account_number - 40000: (r.Company_name, r.GL_Category) for r in found}
    # NORTH and north have two labels each, South and south one; the first in binary order wins.
    assert [found[k][0] for k in range(11)] == ["NORTH"] * 5 + ["South"] * 2 + [None] + ["école"] * 3
    assert [found[k][1] for k in range(4)] == ["Fees", None, "Rent", None]


def test_earlier_months_tell_zero_from_not_reported(spark):
    rows = [("A", "2023-01-31", "Rent", 10), ("A", "2023-01-15", "Fees", 5), ("A", "2024-01-31", "Rent", 12), ("A", "2024-01-31", None, 1),
            ("A", "2024-02-29", "Rent", 7), ("B", "2024-01-31", "Rent", 3), (None, "2024-01-31", "Rent", 99), ("A", None, "Rent", 99)]
    rows = [(c, d and dt.date.fromisoformat(d), g, Decimal(n)) for c, d, g, n in rows]
    found = income_statement_yoy(spark.createDataFrame(rows, "Company_name string, period date, GL_Category string, Cost decimal(28,10)"))
    assert {f.name: f.dataType.simpleString() for f in found.schema}["change"] == "decimal(38,10)"
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found.collect()} == {
        ("A", 2023, 1, "Rent"): (10, None, None), ("A", 2023, 1, "Fees"): (5, None, None),
        ("A", 2024, 1, "Rent"): (12, 10, 2), ("A", 2024, 1, "Fees"): (0, 5, -5), ("A", 2024, 1, None): (1, 0, 1),
        ("A", 2024, 2, "Rent"): (7, None, None), ("B", 2024, 1, "Rent"): (3, None, None)}


def test_an_amount_that_returns_is_a_new_version(spark):
    arrived = {p: dt.datetime(2024, 1, 1 + day) for p, day in (("b", 0), ("a", 0), ("c", 1), ("d", 2), ("e", 3), ("f", 3))}
    amounts = [("a", 5), ("b", 2), ("b", 3), ("c", 7), ("d", 5), ("e", 5), ("f", 9), ("unlisted", 1)]
    rows = [(p, 40000, "A", None, "Actual", Decimal(n)) for p, n in amounts] + [("a", None, "A", None, "Actual", Decimal(1))]
    long = spark.createDataFrame(rows, "path string, Account_number long, Company_name string, Date string, Metric string, Cost decimal(28,10)")
    files = spark.createDataFrame(list(arrived.items()), "path string, modified_at timestamp")
    found = restatement_history(long, files).orderBy("version").collect()
    assert [(r.version, r.cost, r.path, r.deliveries) for r in found] == [(1, 5, "a", 2), (2, 7, "c", 1), (3, 5, "d", 2), (4, 9, "f", 1)]
    assert [r.valid_to for r in found] == [r.valid_from for r in found[1:]] + [None]


@pytest.mark.parametrize("amounts, total, status, causes", [
    ({"A": 10, "B": 4, "C": 1}, 15, None, None),  # nothing to explain
    ({"A": 10, "B": 4, "C": 1}, 5, "explained", {"A": 0}),
    ({"A": 10, "B": 4, "C": 1}, 19, "explained", {"B": 2}),
    ({"A": 10, "B": 4, "C": 1}, -5, "explained", {"A": -1}),
    ({"A": 100, "B": 7, "C": 1}, 192, "explained", {"A": 2, "B": -1}),
    ({"A": 4, "B": 4, "C": 1}, 5, "ambiguous", None),
    ({"A": 10, "B": 4, "C": 1}, 1000, "unexplained", None),
    ({"A": 0, "B": 0}, 3, "unexplained", None),
    ({}, 3, None, None), ({"A": 3}, None, None, None),
])
def test_planted_causes_are_found(spark, amounts, total, status, causes):
    if status == "explained" and len(causes) == 2:
        total = sum(n * causes.get(c, 1) for c, n in amounts.items())
    booked = [*amounts.items(), *([("All Locations", total)] if total is not None else [])]
    rows = [(1, c, 40000, dt.date(2024, 1, 31), "Actual", Decimal(n) - 1) for c, n in booked]
    rows += [(1, c, 40000, dt.date(2024, 1, 30), "Actual", Decimal(1)) for c, _ in booked]  # booked in two lines
    found = mismatch_causes(spark.createDataFrame(rows, GROUP_BALANCES_SCHEMA)).collect()
    assert [(r.status, r.causes) for r in found] == ([(status, causes)] if status else [])
