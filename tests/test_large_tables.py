"""Reports over whole raw tables: exact on odd rows, and with bounded work for each task."""

import pytest
from pyspark.sql import functions as F

from dropline.operators import dealing
from dropline.operators.dealing import deal_out
from dropline.plans.racing import analytics, laps

LAPS = "raceId long, driverId long, lap int, position int, time string, milliseconds int, file_date string"


def lap(race, driver, number, ms=90000, day="2021-01-03"):
    return race, driver, number, 1, "1:30", ms, day


@pytest.fixture()
def few_rows_a_task(monkeypatch):
    """Tables of a few rows are dealt out like large ones."""
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 2)


def test_more_rows_are_dealt_out_to_more_tasks(spark, few_rows_a_task):
    dealt = deal_out(spark.range(100).withColumn("key", F.col("id") % 50), "key")
    assert dealt.rdd.getNumPartitions() == 50
    tasks = dealt.select("key", F.spark_partition_id().alias("task")).distinct()
    assert tasks.count() == 50


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_delivery_deals_laps_out_by_their_number(spark, few_rows_a_task):
    raw = spark.createDataFrame([lap(1, d, n) for d in range(4) for n in range(1, 11)], LAPS)
    results = spark.createDataFrame([(d, 1, d, 10) for d in range(4)], "result_id long, race_id long, driver_id long, laps int")
    reported = spark.createDataFrame([(1, "2021-01-03")], "raceId long, file_date string")
    audit = laps.delivery(results, reported, raw)
    assert "hashpartitioning(raceId" in (plan := audit._jdf.queryExecution().executedPlan().toString())
    assert ", 20), REPARTITION_BY_NUM" in plan
    assert [tuple(r) for r in audit.collect()] == [(1, 40, 40, 0, "2021-01-03", "2021-01-03")]


def test_quantiles_deal_laps_out_before_grouping_them(spark, few_rows_a_task):
    raw = spark.createDataFrame([lap(1, 1, n, ms=n * 100) for n in range(1, 21)] + [lap(1, 1, 20, ms=2000)] * 5, LAPS)
    races = spark.createDataFrame([(1, 7, "2021-01-03")], "raceId long, circuitId long, file_date string")
    quantiles = analytics.approx_lap_quantiles_per_circuit(raw, races)
    assert ", 13), REPARTITION_BY_NUM" in quantiles._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in quantiles.collect()] == [(7, 1000, 1800)]


def test_duplicates_are_counted_in_one_shuffle_by_key(spark):
    raw = spark.createDataFrame(
        [lap(1, 1, 1), lap(1, 1, 1), lap(1, 1, 1, ms=1), lap(1, 1, 2), lap(1, 2, 1, day="2021-01-10"), lap(1, None, 1),
         lap(1, None, 1, ms=1)], LAPS)
    report = analytics.duplicate_report_one(raw, "lap_times", ["raceId", "driverId", "lap"])
    assert exchanges(report) == 2
    assert sorted(tuple(r) for r in report.collect()) == [("lap_times", "2021-01-03", 6, 1, 1), ("lap_times", "2021-01-10", 1, 0, 0)]


def test_progression_fills_rounds_without_shuffling_them(spark):
    rows = [(1, 2020, "a", 10.0), (3, 2020, "a", 5.0), (2, 2020, "b", 12.0), (3, 2020, "b", None), (4, 2020, None, 1.0),
            (5, None, "a", 9.0), (6, 2020, "a", 9.0)]
    results = spark.createDataFrame(rows, "race_id long, race_year int, driver_name string, points float")
    races = spark.createDataFrame([(r, r if r < 6 else None) for r in range(1, 7)], "race_id long, round int")
    table = analytics.championship_progression(results, races)
    # The rounds that a driver missed are filled in after the last join.
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Join")
    key = lambda r: (r[1], r[2] or "")
    assert sorted((tuple(r) for r in table.collect()), key=key) == [
        (2020, 1, "a", 10.0, 1), (2020, 2, "a", 10.0, 2), (2020, 2, "b", 12.0, 1), (2020, 3, "a", 15.0, 1), (2020, 3, "b", 12.0, 2),
        (2020, 4, None, 1.0, 3), (2020, 4, "a", 15.0, 1), (2020, 4, "b", 12.0, 2)]


def test_validation_reads_numbers_as_numbers(spark):
    raw = spark.createDataFrame([lap(5, 1, 1), lap(None, 1, 1), (1, 1, 1, None, "\\N", 1, "2021-01-03")], LAPS)
    report = analytics.validate_rows(raw, "lap_times")
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" not in plan and "cast(raceId" not in plan
    assert {r[1]: tuple(r)[2:] for r in report.collect()} == {
        "raceId": (3, 1, 0, 0), "driverId": (3, 0, 0, 0), "lap": (3, 0, 0, 0), "position": (3, 1, 0, 0), "time": (3, 0, 1, 0),
        "milliseconds": (3, 0, 0, 0)}
