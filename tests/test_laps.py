"""Lap charts and the arrival of laps, on rows made up here and against plain SQL."""

import pytest

from dropline.plans.racing import laps
from tests.compare import assert_same, duck

LAPS = "raceId long, driverId long, lap int, milliseconds int, file_date string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_chart_ties_gaps_and_corrections(spark):
    df = spark.createDataFrame(
        [(1, 7, 1, 100, "a"), (1, 7, 2, 100, "a"), (1, 8, 1, 90, "a"), (1, 8, 1, 100, "b"), (1, 8, 1, None, "b"), (1, 8, 2, 120, "a"),
         (1, 9, 1, 80, "a"), (1, 9, 3, 80, "a"), (1, 6, 1, None, "a"), (1, 6, 2, 50, "a"), (1, 7, 0, 5, "a")], LAPS)
    assert rows(laps.chart(df)) == [
        (1, 6, 1, None, None, None), (1, 6, 2, None, None, None), (1, 7, 1, 100, 2, 20), (1, 7, 2, 200, 1, 0),
        (1, 8, 1, 100, 2, 20), (1, 8, 2, 220, 2, 20), (1, 9, 1, 80, 1, 0), (1, 9, 3, None, None, None)]


def test_delivery_waits_for_the_last_lap_needed(spark):
    results = spark.createDataFrame(
        [(1, 1, 7, 2), (2, 1, 8, 1), (3, 1, 8, 9), (4, 1, None, 5), (5, 2, 7, 3), (6, 3, 7, 0), (7, 3, 8, None)],
        "result_id long, race_id long, driver_id long, laps int")
    raw = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b"), (3, "c")], "raceId long, file_date string")
    arrived = spark.createDataFrame(
        [(1, 7, 1, 9, "a"), (1, 7, 1, 9, "b"), (1, 7, 2, 9, "c"), (1, 7, 3, 9, "d"), (1, 8, 5, 9, "b"), (2, 7, 1, 9, "b"),
         (2, 9, 1, 9, "b")], LAPS)
    assert rows(laps.delivery(results, raw, arrived)) == [
        (1, 3, 4, 0, "a", "c"), (2, 3, 1, 1, "b", None), (3, 0, 0, 0, "c", None)]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", [(laps.lap_chart, laps.LAP_CHART_SQL), (laps.lap_delivery_audit, laps.LAP_DELIVERY_AUDIT_SQL)])
def test_lap_queries_match_sql(spark, data_dir, size, query, sql):
    folder = str(data_dir / size)
    assert_same(query(spark, folder), duck(folder), sql)
