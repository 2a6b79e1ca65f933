"""Each building-block query against its DuckDB reference SQL."""

import inspect

import pytest

from donorlens import compare
from donorlens.plans import blocks
from tests.conftest import data_dir

SQL_NAME = {"candidate_key_query": "CANDIDATE_KEY_SQL"}
CASES = sorted(name for name, fn in inspect.getmembers(blocks, inspect.isfunction)
               if fn.__module__ == blocks.__name__ and not name.startswith("_"))


def test_every_block_has_sql():
    missing = [n for n in CASES if not hasattr(blocks, SQL_NAME.get(n, n.upper() + "_SQL"))]
    assert not missing


@pytest.mark.parametrize("name", CASES)
def test_block_matches_reference_sql(spark, name):
    root = data_dir("sf0.001")
    got = compare.spark_rows(getattr(blocks, name)(spark, root))
    sql = getattr(blocks, SQL_NAME.get(name, name.upper() + "_SQL"))
    want = compare.duckdb_rows(compare.duckdb_connection(root), sql)
    problem = compare.diff(got, want)
    assert not problem, f"{name}:\n{problem}"
