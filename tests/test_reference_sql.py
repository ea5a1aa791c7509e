"""Every job with reference SQL against DuckDB over the same stored tables."""

from __future__ import annotations

import pytest

from bankpanel.plans import jobs
from bankpanel.plans.sql import available, reference_sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name, tables):
    folder = data_dir(tables)
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, reference_sql(name))
