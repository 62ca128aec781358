"""Each read-only racing query equals its plain-SQL statement, at sf0.01 and on the
odd tables (NULLs, repeated rows, repeated keys)."""

import pytest

from dropline.plans.racing import queries
from dropline.plans.racing.sql_equivalents import BY_QUERY
from tests.compare import assert_same, duck

_CONS = {}


def _con(folder):
    if folder not in _CONS:
        _CONS[folder] = duck(folder)
    return _CONS[folder]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_sql(spark, data_dir, dataset, name):
    folder = str(data_dir / dataset)
    df = getattr(queries, name)(spark, folder)
    assert_same(df, _con(folder), BY_QUERY[name])
