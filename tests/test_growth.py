"""What jobs do once for each row or file stays cheap as tables grow. All rows
are made up for the tests."""

import os
import re
from decimal import Decimal

from ledgerflow.operators.conform import company_names, conformed_ledger
from ledgerflow.operators.history import duplicate_loads
from ledgerflow.operators.parse import parse_registered_cells, sheet_column_profile
from ledgerflow.schemas import CHART_SCHEMA, LEDGER_SCHEMA
from ledgerflow.session import stage_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def ledger(spark, *rows):
    return spark.createDataFrame([(account, "A", None, Decimal(1), None, name) for name, account in rows], LEDGER_SCHEMA)


def test_only_workbooks_that_may_be_reruns_are_compared_in_full(spark):
    rows = [("twice", 1), ("twice", 2)] * 2 + [("once", 1), ("partly", 1), ("partly", 1), ("partly", 2)] + [(None, 5)] * 3
    found = duplicate_loads(ledger(spark, *rows))
    assert "LeftSemi" in plan(found)
    assert {tuple(r) for r in found.collect()} == {("twice", 2, 2), (None, 3, 1)}


def test_body_cells_are_united_before_labels_are_sorted(spark):
    headers = [(1, 3, "text", "A"), (2, 3, "text", "03/31/2024"), (3, 3, "text", "Actual")]
    body = [(row, col, "number", str(row)) for row in range(5, 50) for col in (3, 4)] + [(50, 4, "text", "unknown")]
    cells = spark.createDataFrame([(7, 8, 1, 2, 3, 4, *cell) for cell in headers + body], (
        "sheet_key long, sheet_key2 long, company_names_row int, date_row int, metric_row int, data_start_row int, "
        "row_idx int, col_idx int, kind string, value string"))
    profile = sheet_column_profile(cells)
    assert sorted(map(tuple, profile.select("col_idx", "Company_name", "Date", "Metric", "_has_invalid", "_last_col", "_rejected").collect())) == [
        (3, "A", "03/31/2024", "Actual", False, 3, False), (4, None, None, None, True, 3, False)]
    assert re.search(r"HashAggregate\(keys=\[[^\]]*_label#", plan(profile).replace("SortAggregate", ""))


def test_amounts_are_parsed_with_one_shuffle(spark):
    headers = [(1, 3, "text", "A"), (1, 4, "text", "B"), (2, 4, "text", "03/31/2024")]
    body = [(row, *cell) for row in (5, 255, 256, 70_000) for cell in ((1, "number", "40000"), (3, "number", str(row)))]
    cells = spark.createDataFrame([(7, 8, 1, 2, 3, 4, *cell) for cell in [*headers, *body, (300, 4, "number", "9"), (300, 5, "number", "1")]], (
        "sheet_key long, sheet_key2 long, company_names_row int, date_row int, metric_row int, data_start_row int, "
        "row_idx int, col_idx int, kind string, value string"))
    sheets = spark.createDataFrame([(7, 8, "p", "s", "f")], "sheet_key long, sheet_key2 long, path string, sheet_name string, file_name string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were many sheets
    try:
        parsed = parse_registered_cells(cells, sheets, profile=stage_table(sheet_column_profile(cells), "profile"))
        assert not re.search(r"Exchange hashpartitioning\([^)]*col_idx", plan(parsed))
        assert plan(parsed).count("REPARTITION_BY_COL") == 1
        assert sorted((r.row_idx, r.Account_number, r.Company_name, r.Date, int(r.Cost)) for r in parsed.collect()) == [
            (5, 40000, "A", None, 5), (255, 40000, "A", None, 255), (256, 40000, "A", None, 256), (300, None, "B", "03/31/2024", 9),
            (70_000, 40000, "A", None, 70_000)]
        many = parse_registered_cells(cells, sheets, n_cells=50_000_000)  # as if there were so many
        assert re.search(r", 50\), REPARTITION_BY_NUM", plan(many))
        assert sorted(many.collect()) == sorted(parsed.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_labels_of_the_ledger_are_read_once_each(spark):
    rows = [(40000, name, None, Decimal(1), date, "f") for name in ("A", "a ", "a ", None) for date in ("Q1 2024", "3/31/2024", "YTD", None)]
    stored = stage_table(spark.createDataFrame(rows, LEDGER_SCHEMA), "ledger")
    found = conformed_ledger(stored, spark.createDataFrame([], CHART_SCHEMA))
    assert "last_day" not in plan(found) and "Company_name" not in plan(company_names(stored))  # but in what they read
    assert sorted(str(r.period) for r in found.collect()) == ["2024-03-31"] * 8 + ["None"] * 8
    assert {r.Company_name for r in found.collect()} == {"a", None}
