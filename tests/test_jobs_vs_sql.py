"""Jobs that write tables return what their plain-SQL statements say (sf0.001)."""

import pytest

from dropline.plans.racing import jobs, streams
from dropline.plans.racing.sql_equivalents import JOB_SQL
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def con(small):
    return duck(small)


@pytest.mark.parametrize("name", sorted(JOB_SQL))
def test_job_matches_sql(spark, small, con, name):
    fn = getattr(jobs, name, None) or getattr(streams, name)
    assert_same(fn(spark, small), con, JOB_SQL[name])
