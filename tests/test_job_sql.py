"""Each job equals its plain-SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_bag, duckdb_result
from trackcraft import tables
from trackcraft.statements import JOB_SQL

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOB_SQL))
def test_job_equals_sql(spark, data_dir, folder, name):
    path = data_dir.rstrip("/") + "/" + folder if folder != "odd" else data_dir.rstrip("/") + "/odd"
    job = getattr(tables, name)
    expected = duckdb_result(path, JOB_SQL[name])
    assert_same_bag(job(spark, path), expected)
