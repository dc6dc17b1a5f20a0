"""Each batch job equals its expected-result SQL, run in DuckDB over the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from crowdflow.plans import batch
from tests.compare import diff, duckdb_rows, same
from tests.conftest import data_root

SQL_DIR = Path(batch.__file__).parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(batch, p.stem))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_job_matches_sql(spark, size, name):
    folder = str(data_root() / size)
    sql = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in getattr(batch, name)(spark, folder).collect()]
    assert same(got, expected), diff(got, expected)
