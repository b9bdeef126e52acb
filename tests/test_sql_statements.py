"""Every job that SQL can state gives the same rows in Spark as its SQL in DuckDB."""

from __future__ import annotations

import pytest

from conftest import duck, table_dir
from helpers import same_rows
from pedalflow.plans import jobs
from pedalflow.plans.statements import statement, statement_names

FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", statement_names())
def test_job_matches_sql(spark, name, folder):
    d = table_dir(folder)
    df = getattr(jobs, name)(spark, d)
    rel = duck(d).sql(statement(name))
    assert list(df.columns) == list(rel.columns)
    ok, why = same_rows(df.collect(), rel.fetchall())
    assert ok, why
