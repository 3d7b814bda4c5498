"""Physical-plan properties that matter at scale."""

from ledgerflow.operators import chart, parse
from ledgerflow.sources.tables import TableFolder


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsing_runs_without_python(spark, small_dir):
    t = TableFolder(spark, small_dir)
    p = plan(chart.enrich_ledger(parse.parse_trial_balance(t.manifest(), t.cells()), t.chart()))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in p


def test_scan_prunes_columns(spark, small_dir):
    t = TableFolder(spark, small_dir)
    df = t.ledger().groupBy("Company_name").count()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<Company_name:string>" in text


def test_parser_reads_the_cell_table_twice(spark, small_dir):
    t = TableFolder(spark, small_dir)
    df = parse.parse_trial_balance(t.manifest(), t.cells())
    df.write.format("noop").mode("overwrite").save()
    assert plan(df).count("sheet_cells.parquet") == 2
