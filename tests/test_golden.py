"""A hand-worked trial balance: parsing, enrichment, dimensions, fact and profile.

All rows below are made up for the test.
"""

import pytest

from ledgerflow.operators import chart, parse
from ledgerflow.schemas import CELLS_SCHEMA, CHART_SCHEMA, MANIFEST_SCHEMA

PATH = "/in/tb q1.xlsx"

# row, col, kind, value: a title, three header rows, a caption row and six accounts.
GRID = [
    (1, 1, "text", "Trial balance"),
    (2, 3, "text", "North"), (2, 4, "text", "South"), (2, 5, "text", "All Locations"),
    (3, 3, "text", "03/31/2024"), (3, 4, "text", "03/31/2024"), (3, 5, "text", "03/31/2024"),
    (4, 3, "text", "Actual"), (4, 4, "text", "Actual"), (4, 5, "text", "Actual"),
    (5, 1, "text", "Number"), (5, 2, "text", "Name"),
    (5, 3, "text", "Balance"), (5, 4, "text", "Balance"), (5, 5, "text", "Balance"),
    (6, 1, "number", "39999"), (6, 2, "text", "Reserves"),
    (6, 3, "number", "100"), (6, 4, "number", "50"), (6, 5, "number", "150"),
    (7, 1, "number", "40000"), (7, 2, "text", "Sales"),
    (7, 3, "number", "-300"), (7, 4, "number", "-200"), (7, 5, "number", "-500"),
    (8, 1, "number", "50000"), (8, 2, "text", "Materials"),
    (8, 3, "number", "120.5"), (8, 5, "number", "125.5"),
    (9, 1, "number", "60000"), (9, 2, "text", "Wages"),
    (9, 3, "number", "0"), (9, 4, "number", "80"),
    (10, 1, "number", "100000"), (10, 2, "text", "Clearing"), (10, 5, "number", "7"),
    (11, 1, "number", "100001"), (11, 2, "text", "Memo"),
    (11, 3, "number", "1"), (11, 5, "number", "1"),
]

CHART = [(40000, "Sales", "Revenue"), (50000, "Materials", "Supplies"),
         (50000, "Materials", "Direct costs"), (60000, "Wages", "Staff, total")]


@pytest.fixture(scope="module")
def tables(spark):
    manifest = spark.createDataFrame(
        [("/in", "tb q1.xlsx", "TB", 2, 3, 4, 5, "Account_number", "Account_name", "/out/tb.csv")],
        MANIFEST_SCHEMA)
    cells = spark.createDataFrame([(PATH, "TB", *c) for c in GRID], CELLS_SCHEMA)
    return manifest, cells, spark.createDataFrame(CHART, CHART_SCHEMA)


def test_parse_keeps_zero_and_drops_blanks(tables):
    manifest, cells, _ = tables
    long = parse.parse_trial_balance(manifest, cells)
    rows = long.collect()
    assert len(rows) == 13
    assert any(r.Account_number == 60000 and r.Cost == 0 for r in rows)
    assert {r.Company_name for r in rows} == {"North", "South", "All Locations"}
    assert {r.Date for r in rows} == {"03/31/2024"} and {r.Metric for r in rows} == {"Actual"}


def test_enrichment_filters_and_dedups_the_chart(tables):
    manifest, cells, gl = tables
    enriched = chart.enrich_ledger(parse.parse_trial_balance(manifest, cells), gl).collect()
    assert len(enriched) == 8
    cats = {(r.Account_number, r.Company_name): r.GL_Category for r in enriched}
    assert cats[(50000, "North")] == "Direct costs"
    assert cats[(100000, "All Locations")] is None
    assert {r.file_name for r in enriched} == {"tb q1.xlsx"}


def test_text_amount_rejects_only_its_sheet(spark, tables):
    manifest, cells, _ = tables
    other = [("/in/b.xlsx", "TB", r, c, k, v) for (r, c, k, v) in GRID]
    bad = [("/in/b.xlsx", "TB", 9, 5, "text", "tbd")]
    both = cells.unionByName(spark.createDataFrame(other[:-1] + bad, CELLS_SCHEMA))
    m2 = manifest.unionByName(spark.createDataFrame(
        [("/in", "b.xlsx", "TB", 2, 3, 4, 5, "Account_number", "Account_name", None)], MANIFEST_SCHEMA))
    long = parse.parse_trial_balance(m2, both)
    assert {r.path for r in long.collect()} == {PATH}
    verdicts = {r.verdict for r in parse.bad_amount_cells(m2, both).collect()}
    assert verdicts == {"invalid"}
