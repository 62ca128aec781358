"""The pipeline end to end: a strict drop-by-drop replay and the one-pass catch-up
leave identical tables; plans stay in the JVM and prune their scans."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from dropline.plans.racing import queries
from dropline.plans.racing.jobs import all_drop_dates, scored_results_incremental
from dropline.plans.racing.pipeline import STEPS, RacingLake
from dropline.sources.raw import DropTables

STAMPS = {"ingestion_date", "create_date", "created_date", "updated_date"}


def _bag(lake, name):
    df = lake.table(name)
    if "updated_date" in df.columns:
        df = df.withColumn("__updated", F.col("updated_date").isNotNull())
    cols = [c for c in df.columns if c not in STAMPS]
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_replay_equals_catch_up(spark, data_dir, folder):
    src = DropTables(spark, str(data_dir / folder))
    dates = all_drop_dates(src)
    replayed = RacingLake(spark, src)
    replayed.replay(dates)
    caught_up = RacingLake(spark, src)
    caught_up.catch_up(dates[-1])
    for name in STEPS:
        assert _bag(replayed, name) == _bag(caught_up, name), name


def test_replay_resumes_inside_a_drop(spark, data_dir):
    src = DropTables(spark, str(data_dir / "sf0.001"))
    dates = all_drop_dates(src)[:6]
    lake = RacingLake(spark, src)
    stop_at = (dates[0], "results")
    with pytest.raises(RuntimeError):
        lake.replay(dates, stop_after=lambda d, step: (d, step) == stop_at)
    assert lake.last_completed_drop() is None
    again = RacingLake(spark, src, root=lake.root, name=lake.name)
    again.replay(dates)
    straight = RacingLake(spark, src)
    straight.replay(dates)
    for name in ("results", "pit_stops", "lap_times", "race_results", "driver_standings"):
        assert _bag(again, name) == _bag(straight, name), name


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["dominant_drivers_ranked", "lap_time_stats", "hot_driver_laps",
                                  "championship_progression", "races_filtered", "driver_standings_all_seasons"])
def test_plans_have_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(queries, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_drop_filter_reaches_the_scan(spark, sf001):
    src = DropTables(spark, sf001)
    df = src.read("results").where(F.col("file_date") == "2021-01-03").select("resultId")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2021-01-03)]" in plan
    assert "ReadSchema: struct<resultId:bigint,file_date:string>" in plan


def test_scores_merged_in_date_order_equal_the_one_pass_catch_up(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    lake = RacingLake(spark, DropTables(spark, folder))
    lake.catch_up(all_drop_dates(lake.source)[-1], tables=("calculated_race_results",))
    merged = scored_results_incremental(spark, folder).withColumn("__updated", F.col("updated_date").isNotNull())
    cols = [c for c in merged.columns if c not in STAMPS]
    assert merged.where("__updated").count() > 0
    assert Counter(tuple(r[c] for c in sorted(cols)) for r in merged.collect()) == Counter(
        tuple(r[c] for c in sorted(cols)) for r in lake.table("calculated_race_results")
        .withColumn("__updated", F.col("updated_date").isNotNull()).collect())
