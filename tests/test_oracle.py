"""Every query that has a DuckDB twin must return the same rows at sf0.01."""

import importlib

import pytest

from lakemart.plans import oracle
from tests.compare import assert_same, duckdb_rows

DOMAIN_APIS = [importlib.import_module(f"lakemart.plans.{d}.api") for d in oracle.DOMAINS]


def query_function(name):
    for mod in DOMAIN_APIS:
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


SQL = oracle.all_sql()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_duckdb(spark, data_dir, name, dataset):
    root = f"{data_dir}/{dataset}"
    df = query_function(name)(spark, root)
    rows = df.collect()
    cols, duck = duckdb_rows(root, SQL[name])
    assert_same(df.columns, rows, cols, duck)
