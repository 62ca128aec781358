"""Racing queries: each takes a session and the folder holding the raw drop
tables (``<folder>/<dataset>.parquet``) and returns a DataFrame.

Unless stated otherwise, "as of the last drop" means after loading every drop
up to the latest drop date found in any raw dataset: dimensions from their
latest snapshot, facts by keyed upsert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.operators.changes import dedupe_by_key, delete_where, merge_insert_only, merge_upsert
from dropline.operators.ranking import rank_in_group
from dropline.plans.racing import analytics, reports
from dropline.plans.racing.marts import (
    constructor_standings as _constructor_standings,
)
from dropline.plans.racing.marts import (
    driver_standings as _driver_standings,
)
from dropline.plans.racing.marts import enrich_results, scored_top_ten
from dropline.plans.racing.state import (
    dimension_as_of,
    fact_upsert_state,
    last_drop,
    last_fact_drop,
)
from dropline.sources.raw import DropTables


def _src(spark: SparkSession, folder: str) -> DropTables:
    return DropTables(spark, folder)


def _dims(src: DropTables, d: str) -> dict[str, DataFrame]:
    return {n: dimension_as_of(src, n, d, distinct=True)
            for n in ("races", "circuits", "drivers", "constructors")}


def race_results_as_of(src: DropTables, d: str) -> DataFrame:
    """Every upserted result up to ``d`` enriched with the dimensions as of ``d``."""
    dims = _dims(src, d)
    return enrich_results(fact_upsert_state(src, "results", d), dims["races"], dims["circuits"],
                          dims["drivers"], dims["constructors"])


def race_results_of_drop(src: DropTables, d: str) -> DataFrame:
    """The enriched results written by drop ``d`` (the race results mart of ``d``)."""
    dims = _dims(src, d)
    rows = fact_upsert_state(src, "results", d).where(F.col("file_date") == d)
    return enrich_results(rows, dims["races"], dims["circuits"], dims["drivers"], dims["constructors"])


def scored_as_of(src: DropTables, d: str) -> DataFrame:
    """Top-ten finishes up to ``d`` scored 11 minus position (dimensions as of ``d``)."""
    dims = _dims(src, d)
    return scored_top_ten(fact_upsert_state(src, "results", d), dims["races"], dims["drivers"],
                          dims["constructors"])


# Read-only reports -----------------------------------------------------------

def races_filtered(spark: SparkSession, folder: str, season: int = 2019, max_round: int = 5) -> DataFrame:
    """Races of one season up to a round, from the processed races table.

    The filter is SQL with bound parameters over a session view, so caller
    values never become SQL text.
    """
    import uuid
    src = _src(spark, folder)
    view = f"races_{uuid.uuid4().hex[:10]}"
    dimension_as_of(src, "races", last_drop(src)).createOrReplaceTempView(view)
    return spark.sql(f"SELECT race_id, race_year, round, circuit_id, name, race_timestamp FROM {view} "
                     "WHERE race_year = :season AND round <= :max_round",
                     args={"season": season, "max_round": max_round})


def driver_points_by_year(spark: SparkSession, folder: str, seasons: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """Points and distinct race names per driver and season, ranked within the season."""
    src = _src(spark, folder)
    rr = race_results_as_of(src, last_drop(src)).where(F.col("race_year").isin(list(seasons)))
    agg = (rr.groupBy("driver_name", "race_year")
           .agg(F.sum("points").cast("double").alias("total_points"),
                F.count_distinct("race_name").alias("number_of_races")))
    return rank_in_group(agg, ["race_year"], "total_points", "rank")


def drivers_per_nationality(spark: SparkSession, folder: str, minimum: int = 50) -> DataFrame:
    """Driver rows per nationality with at least ``minimum`` rows, most first."""
    src = _src(spark, folder)
    drivers = dimension_as_of(src, "drivers", last_drop(src))
    return (drivers.groupBy("nationality").agg(F.count(F.lit(1)).alias("total"))
            .where(F.col("total") >= minimum).orderBy(F.col("total").desc()))


def youngest_driver_dob(spark: SparkSession, folder: str) -> DataFrame:
    """Latest date of birth and the number of driver rows."""
    src = _src(spark, folder)
    drivers = dimension_as_of(src, "drivers", last_drop(src))
    return drivers.agg(F.max("dob").alias("max_dob"), F.count(F.lit(1)).alias("row_count"))


def rank_drivers_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Oldest first within each nationality; unknown birth dates rank first."""
    from pyspark.sql import Window
    src = _src(spark, folder)
    drivers = dimension_as_of(src, "drivers", last_drop(src))
    w = Window.partitionBy("nationality").orderBy(F.col("dob").asc_nulls_first())
    return drivers.select("driver_id", "name", "nationality", "dob", F.rank().over(w).alias("age_rank"))


def season_team_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points, distinct drivers and distinct races per season and team."""
    src = _src(spark, folder)
    rr = race_results_as_of(src, last_drop(src))
    return (rr.groupBy("race_year", "team")
            .agg(F.sum("points").cast("double").alias("total_points"),
                 F.count_distinct("driver_name").alias("drivers"),
                 F.count_distinct("race_id").alias("races")))


def distinct_race_years(spark: SparkSession, folder: str, d: str | None = None) -> DataFrame:
    """Seasons touched by one drop's results (default: the latest drop holding results)."""
    src = _src(spark, folder)
    d = d or last_fact_drop(src)
    return race_results_of_drop(src, d).select("race_year").distinct()


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, extra exact copies and repeated keys per raw table and drop."""
    src = _src(spark, folder)
    parts = [analytics.duplicate_report_one(src.read(t), t, keys)
             for t, keys in analytics.DUPLICATE_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _snapshot_dates(src: DropTables, name: str) -> list[str]:
    return [r[0] for r in src.read(name).select("file_date").distinct().orderBy("file_date").limit(2).collect()]


def merge_upsert_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert of the second drivers snapshot into the first, by driver id."""
    src = _src(spark, folder)
    raw = src.read("drivers")
    a, b = _snapshot_dates(src, "drivers")
    target = raw.where(F.col("file_date") == a).distinct()
    source = raw.where(F.col("file_date") == b).distinct()
    return merge_upsert(target, source, ["driverId"])


def merge_insert_only_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers of the first snapshot plus second-snapshot drivers it lacks."""
    src = _src(spark, folder)
    raw = src.read("drivers")
    a, b = _snapshot_dates(src, "drivers")
    target = raw.where(F.col("file_date") == a).distinct()
    source = raw.where(F.col("file_date") == b).distinct()
    return merge_insert_only(target, source, ["driverId"])


def delete_results_where(spark: SparkSession, folder: str) -> DataFrame:
    """Stored results without places beyond ten, then without zero points (unknowns kept)."""
    src = _src(spark, folder)
    rows = fact_upsert_state(src, "results", last_drop(src)).select(
        "result_id", "race_id", "driver_id", "position", "points")
    step1 = delete_where(rows, F.col("position") > 10)
    return delete_where(step1, F.col("points") == 0)


def dedupe_results_by_race_driver(spark: SparkSession, folder: str) -> DataFrame:
    """One raw result per race and driver: the lowest result id, its latest drop."""
    src = _src(spark, folder)
    raw = src.read("results")
    kept = dedupe_by_key(raw, ["raceId", "driverId"], [F.col("resultId").asc(), F.col("file_date").desc()])
    return kept.select("resultId", "raceId", "driverId", "constructorId", "position", "points", "file_date")


def dimension_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Attributes changed between consecutive snapshots of constructors, circuits, drivers."""
    src = _src(spark, folder)
    out = None
    for t in ("constructors", "circuits", "drivers"):
        part = analytics.dimension_changes_one(src.read(t), t)
        out = part if out is None else out.unionByName(part)
    return out


def late_corrections_report(spark: SparkSession, folder: str) -> DataFrame:
    """Result rows re-sent later with changed values, and which columns changed."""
    src = _src(spark, folder)
    return analytics.late_corrections(src.read("results"), src.read("races"))


def scored_results_full(spark: SparkSession, folder: str) -> DataFrame:
    """Every top-ten finish up to the last drop scored 11 minus position (no writes)."""
    src = _src(spark, folder)
    return scored_as_of(src, last_drop(src)).select(
        "race_year", "team_name", "driver_name", "position", "points", "calculated_points")


def dominant_drivers(spark: SparkSession, folder: str, min_races: int = 50) -> DataFrame:
    src = _src(spark, folder)
    return reports.dominant_drivers(scored_as_of(src, last_drop(src)), min_races)


def dominant_teams(spark: SparkSession, folder: str, years: tuple[int, int] = (2001, 2011),
                   min_races: int = 100) -> DataFrame:
    src = _src(spark, folder)
    return reports.dominant_teams(scored_as_of(src, last_drop(src)), years, min_races)


def dominant_drivers_ranked(spark: SparkSession, folder: str, min_races: int = 50) -> DataFrame:
    src = _src(spark, folder)
    return reports.dominant_drivers_ranked(scored_as_of(src, last_drop(src)), min_races)


def top_driver_seasons(spark: SparkSession, folder: str, k: int = 10, min_races: int = 50) -> DataFrame:
    src = _src(spark, folder)
    return reports.top_driver_seasons(scored_as_of(src, last_drop(src)), k, min_races)


def team_total_wins(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return reports.team_total_wins(_constructor_standings(race_results_as_of(src, last_drop(src))))


def season_champions(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return analytics.season_champions(race_results_as_of(src, last_drop(src)))


def championship_progression(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    d = last_drop(src)
    return analytics.championship_progression(race_results_as_of(src, d),
                                              dimension_as_of(src, "races", d, distinct=True))


def wins_by_circuit(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return analytics.wins_by_circuit(race_results_as_of(src, last_drop(src)))


def lap_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return analytics.lap_time_stats(fact_upsert_state(src, "lap_times", last_drop(src)))


def fastest_lap_per_race(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return analytics.fastest_lap_per_race(fact_upsert_state(src, "lap_times", last_drop(src)))


def pit_stop_summary(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return analytics.pit_stop_summary(fact_upsert_state(src, "pit_stops", last_drop(src)))


def grid_to_finish(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    d = last_drop(src)
    return analytics.grid_to_finish(fact_upsert_state(src, "results", d),
                                    dimension_as_of(src, "races", d, distinct=True))


def qualifying_vs_result(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    d = last_drop(src)
    return analytics.qualifying_vs_result(fact_upsert_state(src, "qualifying", d),
                                          fact_upsert_state(src, "results", d))


def driver_career_summary(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    d = last_drop(src)
    return analytics.driver_career_summary(fact_upsert_state(src, "results", d),
                                           dimension_as_of(src, "races", d, distinct=True))


def hot_driver_laps(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    d = last_drop(src)
    return analytics.hot_driver_laps(fact_upsert_state(src, "lap_times", d),
                                     dimension_as_of(src, "drivers", d, distinct=True))


def approx_distinct_drivers_per_season(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return analytics.approx_distinct_drivers_per_season(src.read("lap_times"), src.read("races"))


def approx_lap_quantiles_per_circuit(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return analytics.approx_lap_quantiles_per_circuit(src.read("lap_times"), src.read("races"))


def driver_standings_all_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Driver standings of every season as of the last drop (no writes)."""
    src = _src(spark, folder)
    return _driver_standings(race_results_as_of(src, last_drop(src)))
