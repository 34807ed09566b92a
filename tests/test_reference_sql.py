"""Every job with reference SQL returns the same rows as the SQL run in DuckDB.

Runs on the smallest table set and on the copy with nulls, repeated rows and
repeated keys.
"""

import os

import pytest

from folio.operators import history_sql, pricing_sql, quality_sql, returns_sql, snapshot_sql
from folio.plans import jobs
from tests.oracle import compare, duckdb_rows

MODULES = [snapshot_sql, history_sql, pricing_sql, quality_sql, returns_sql]
NAMES = sorted(
    name.lower()
    for module in MODULES
    for name, value in vars(module).items()
    if name.isupper() and isinstance(value, str) and value.lstrip().upper().startswith("WITH")
    and hasattr(jobs, name.lower())
)
SQL = {name: getattr(m, name.upper()) for m in MODULES for name in NAMES if hasattr(m, name.upper())}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    return path


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, root, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, root).collect()]
    want = duckdb_rows(root, SQL[name])
    problem = compare(got, want)
    assert problem is None, f"{name}: {problem}"
