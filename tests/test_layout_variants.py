"""Sheet layout variants, on a made-up sheet: blank company label, header rows
in another order, date cells as labels, two metrics per company, a column past
Z, an unlabelled notes column and blank body rows."""

import datetime as dt

from ledgerflow.operators.layout import header_gaps, sheet_headers
from ledgerflow.operators.parse import parse_trial_balance, skipped_body_rows
from ledgerflow.schemas import CELLS_SCHEMA, MANIFEST_SCHEMA

P = "/in/v.xlsx"


def cells(spark):
    grid = [
        # Date row above the company row; company labels in row 3, metrics in row 4.
        (2, 3, "date", "2024-03-31"), (2, 4, "date", "2024-03-31"), (2, 27, "text", "03/31/2024"),
        (3, 3, "text", "North "), (3, 27, "text", "NORTH"),
        (4, 3, "text", "Actual"), (4, 4, "text", "Budget"), (4, 27, "text", " Actual"),
        (5, 1, "text", "Acct #"),
        (6, 1, "number", "40000.0"), (6, 2, "text", "Sales"), (6, 3, "number", "10"),
        (6, 4, "number", "12"), (6, 27, "number", "1"), (6, 28, "text", "reviewed"),
        (8, 1, "text", "50000"), (8, 3, "text", "N/A"), (8, 4, "number", "-3.25"),
        (9, 1, "text", "Total"), (9, 3, "number", "10"),
    ]
    manifest = spark.createDataFrame(
        [("/in", "v.xlsx", "S", 3, 2, 4, 5, "Account_number", "Account_name", None)], MANIFEST_SCHEMA)
    return manifest, spark.createDataFrame([(P, "S", *c) for c in grid], CELLS_SCHEMA)


def test_headers_follow_the_manifest_rows(spark):
    manifest, c = cells(spark)
    headers = {r.col_idx: (r.Company_name, r.Date, r.Metric) for r in sheet_headers(manifest, c).collect()}
    assert sorted(headers) == list(range(3, 28))
    assert headers[3] == ("North ", "03/31/2024", "Actual")
    assert headers[4] == (None, "03/31/2024", "Budget")
    assert headers[27] == ("NORTH", "03/31/2024", " Actual")
    assert headers[5] == (None, None, None)


def test_parse_variants(spark):
    manifest, c = cells(spark)
    rows = {(r.row_idx, r.col_idx): r for r in parse_trial_balance(manifest, c).collect()}
    assert set(rows) == {(6, 3), (6, 4), (6, 27), (8, 4), (9, 3)}
    assert rows[(6, 3)].Account_number == 40000 and rows[(8, 4)].Account_number == 50000
    assert rows[(9, 3)].Account_number is None and rows[(8, 4)].Account_name is None
    assert rows[(6, 4)].Company_name is None and rows[(6, 4)].Metric == "Budget"


def test_gaps_and_skipped_rows(spark):
    manifest, c = cells(spark)
    gaps = {(r.col_idx, r.issue) for r in header_gaps(manifest, c).collect()}
    assert (4, "no_company") in gaps and (5, "no_company") in gaps and (5, "no_date") in gaps
    assert (28, "unlabelled_column") in gaps and (27, "no_company") not in gaps
    skipped = {r.row_idx: (r.label, r.amount_cells) for r in skipped_body_rows(manifest, c).collect()}
    assert skipped == {9: ("Total", 1)}


def test_date_labels_are_rendered(spark):
    manifest, c = cells(spark)
    (row,) = [r for r in sheet_headers(manifest, c).collect() if r.col_idx == 3]
    assert dt.datetime.strptime(row.Date, "%m/%d/%Y").date() == dt.date(2024, 3, 31)
