"""Every job with reference SQL returns exactly what DuckDB returns over the
same tables, on the small scale and on the odd tables (NULLs, repeats)."""

import pytest

from tests.cases import SQL_CASES
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def connections(small_dir, odd_dir):
    return {"small": (small_dir, duck(small_dir)), "odd": (odd_dir, duck(odd_dir))}


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_reference_sql(spark, connections, folder, name):
    tables_dir, con = connections[folder]
    job, sql = SQL_CASES[name]
    assert_same(job(spark, tables_dir), con, sql)
