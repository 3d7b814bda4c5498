"""Writing jobs: batch ingest statuses and appends, CSV export round trip,
replace-by-file, and the star-schema build."""

import os

from ledgerflow.operators import chart, history, parse
from ledgerflow.plans import folder_jobs
from ledgerflow.sources.tables import TableFolder
from tests.oracle import assert_same, duck


def test_replace_by_file_swaps_whole_workbooks(spark, small_dir):
    t = TableFolder(spark, small_dir)
    result = folder_jobs.ledger_replace_by_file(spark, small_dir)
    new_rows = chart.enrich_ledger(parse.parse_trial_balance(t.manifest(), t.cells()), t.chart())
    expected = history.merge_replace_by_file(t.ledger(), new_rows)
    assert_same(result, duck(small_dir), history.LEDGER_REPLACE_BY_FILE_SQL)
    assert result.count() == expected.count()
