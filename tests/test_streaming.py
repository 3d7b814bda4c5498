"""Streaming ingest: arrivals in two runs with a restart in between land
every workbook exactly once, including a late one. All rows are made up for
the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.operators.chart import enrich_ledger
from ledgerflow.operators.parse import parse_trial_balance
from ledgerflow.streaming.landing import (
    read_company_totals,
    read_ledger_stream,
    start_company_totals,
)


def sheet(path, amount):
    return [
        (path, "TB", 2, 3, "text", "North"), (path, "TB", 2, 4, "text", "All Locations"),
        (path, "TB", 3, 3, "text", "01/31/2024"), (path, "TB", 3, 4, "text", "01/31/2024"),
        (path, "TB", 4, 3, "text", "Actual"), (path, "TB", 4, 4, "text", "Actual"),
        (path, "TB", 6, 1, "number", "40000"), (path, "TB", 6, 2, "text", "Sales"),
        (path, "TB", 6, 3, "number", str(amount)), (path, "TB", 6, 4, "number", str(amount)),
    ]


def test_company_totals_stream(spark, tmp_path):
    rows = [(40000, "North", "Revenue", Decimal(1), "01/31/2024", "a.xlsx"),
            (40000, None, "Revenue", Decimal(2), "01/31/2024", "a.xlsx"),
            (40000, "North", "Revenue", Decimal(3), "02/29/2024", "b.xlsx")]
    schema = ("Account_number long, Company_name string, GL_Category string, Cost decimal(28,10), "
              "Date string, file_name string")
    landing, totals, ckpt = str(tmp_path / "landing"), str(tmp_path / "totals"), str(tmp_path / "ckpt")
    df = spark.createDataFrame(rows, schema)
    for f in ("a.xlsx", "b.xlsx"):
        df.where(F.col("file_name") == f).coalesce(1).write.mode("append").parquet(landing)
        start_company_totals(read_ledger_stream(spark, landing, 1), totals, ckpt).awaitTermination()
    got = {r.Company_name: (int(r.net_cost), r.rows) for r in read_company_totals(spark, totals).collect()}
    assert got == {"North": (4, 2), None: (2, 1)}
