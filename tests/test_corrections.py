"""Totals kept up to date by corrections equal totals summed anew."""

import random

import pytest
from dropline.operators.totals import totals
from dropline.plans.racing.corrections import STANDINGS_BEFORE_CORRECTIONS_SQL, standings_before_corrections
from tests.compare import assert_same, duck

SCHEMA = "result INT, driver STRING, season INT, team STRING, points FLOAT, position INT"


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_standings_before_corrections(spark, data_dir, size):
    folder = str(data_dir / size)
    assert_same(standings_before_corrections(spark, folder), duck(folder), STANDINGS_BEFORE_CORRECTIONS_SQL)
