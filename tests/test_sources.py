"""Chart CSV reading keeps text exactly, and the chart deduplicates as the
ingest expects. The chart rows are made up for the test."""

from ledgerflow.operators.chart import mapping_dedup
from ledgerflow.sources.tables import read_chart_csv

CSV = '''Account_no,GL_Name,GL_Category
40000, Sales ,Revenue
50000,"Materials, raw","Direct costs"
50000,"Say ""hi""",Supplies
60000,Café,"Staff, total"
10120,Cash,
'''


def test_chart_csv_round_trip(spark, tmp_path):
    path = tmp_path / "chart.csv"
    path.write_text(CSV, encoding="utf-8")
    rows = read_chart_csv(spark, str(path)).collect()
    names = {r.GL_Name for r in rows}
    assert " Sales " in names and "Materials, raw" in names and 'Say "hi"' in names and "Café" in names
    by_account = {r.Account_no: r.GL_Category for r in mapping_dedup(read_chart_csv(spark, str(path))).collect()}
    assert by_account == {40000: "Revenue", 50000: "Direct costs", 60000: "Staff, total", 10120: None}


def test_chart_csv_inferred_types(spark, tmp_path):
    path = tmp_path / "chart.csv"
    path.write_text(CSV, encoding="utf-8")
    df = read_chart_csv(spark, str(path), schema=None)
    assert dict(df.dtypes)["Account_no"] == "int"
