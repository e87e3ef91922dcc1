"""Every query with reference SQL returns the same rows in Spark and in DuckDB."""

import inspect
import os

import pytest

from rfmlens.plans import batch, dashboard, ledger, orders, reference_sql, saved, snapshot
from tests.helpers import as_bag, duckdb_over

MODULES = (batch, dashboard, ledger, orders, saved, snapshot)


def library_query(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


NAMES = [n for n in reference_sql.query_names() if library_query(n) is not None]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, scale, name):
    data_dir = os.path.join(data_root, scale)
    con = duckdb_over(data_dir)
    expected = con.execute(reference_sql.reference_sql(name)).fetchall()
    columns = [c[0] for c in con.description]
    got = library_query(name)(spark, data_dir)
    assert got.columns == columns
    assert as_bag(got.collect()) == as_bag(expected)
