"""The jobs with reference SQL, run on the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir, duck_views
from tests.frames import assert_same_rows
from tests.test_jobs_vs_sql import CASES


@pytest.fixture(scope="module")
def duck_odd():
    return duck_views(data_dir("odd"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_rows(spark, duck_odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir("odd")), duck_odd.execute(sql))
