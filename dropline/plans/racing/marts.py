"""Marts: enriched race results, standings and scored top-ten finishes.

Pure functions of processed DataFrames.  The fact side is always the large
one; dimensions are joined as they are and Spark chooses broadcast or
sort-merge from their measured size (adaptive execution re-plans at run
time), so nothing is broadcast on a guess.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropline.functions import audit_timestamp, position_score
from dropline.operators.ranking import count_if, rank_in_group

RACE_RESULTS_COLUMNS = (
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
    "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points",
    "position", "file_date", "create_date",
)


def _dims(races: DataFrame, circuits: DataFrame, drivers: DataFrame, constructors: DataFrame,
          ek: list[str]):
    ra = races.select("race_id", "race_year", F.col("name").alias("race_name"),
                      F.col("race_timestamp").alias("race_date"),
                      F.col("circuit_id").alias("_circuit_id"), *ek)
    ci = circuits.select(F.col("circuit_id").alias("_circuit_id"),
                         F.col("location").alias("circuit_location"), *ek)
    dr = drivers.select("driver_id", F.col("name").alias("driver_name"),
                        F.col("number").alias("driver_number"),
                        F.col("nationality").alias("driver_nationality"), *ek)
    co = constructors.select("constructor_id", F.col("name").alias("team"), *ek)
    return ra, ci, dr, co


def enrich_results(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                   constructors: DataFrame, now: _dt.datetime | None = None,
                   extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Each result joined to its race, circuit, driver and team (inner joins).

    A result with a NULL id or no matching dimension row drops out.  The
    dimensions must hold one row per id (exact repeats removed).  With
    ``extra_keys`` (for example ``snapshot_date``) the joins also match on
    those columns, which lets one pass join every drop to its own snapshot.
    """
    ek = list(extra_keys)
    ra, ci, dr, co = _dims(races, circuits, drivers, constructors, ek)
    r = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                       F.col("time").alias("race_time"), "points", "position", "file_date", *ek)
    joined = (r.join(ra, ["race_id", *ek])
               .join(ci, ["_circuit_id", *ek])
               .join(dr, ["driver_id", *ek])
               .join(co, ["constructor_id", *ek]))
    return joined.select(*[c for c in RACE_RESULTS_COLUMNS if c != "create_date"], *ek,
                         audit_timestamp(now).alias("create_date"))


def driver_standings(race_results: DataFrame) -> DataFrame:
    """Points and wins per driver name, season, nationality and team, ranked in the season.

    Wins count rows with position 1 (NULL is not a win) and do not break ties.
    """
    agg = (race_results.groupBy("driver_name", "race_year", "driver_nationality", "team")
                       .agg(F.sum("points").cast("double").alias("total_points"),
                            count_if(F.col("position") == 1).cast("bigint").alias("wins")))
    return rank_in_group(agg, ["race_year"], "total_points", "rank")


def constructor_standings(race_results: DataFrame) -> DataFrame:
    """Points and wins per season and team, every car counted, ranked in the season."""
    agg = (race_results.groupBy("race_year", "team")
                       .agg(F.sum("points").cast("double").alias("total_points"),
                            count_if(F.col("position") == 1).cast("bigint").alias("wins")))
    return rank_in_group(agg, ["race_year"], "total_points", "rank")


def scored_top_ten(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame,
                   extra_keys: tuple[str, ...] = (), strict_range: bool = True) -> DataFrame:
    """Top-ten finishes joined to race, driver and team, scored ``11 - position``.

    ``strict_range`` keeps positions 1 to 10; otherwise every position up to 10.
    """
    ek = list(extra_keys)
    cond = F.col("position").between(1, 10) if strict_range else F.col("position") <= 10
    r = results.where(cond).select("race_id", "driver_id", "constructor_id", "position", "points",
                                   "file_date", *ek)
    ra = races.select("race_id", "race_year", *ek)
    dr = drivers.select("driver_id", F.col("name").alias("driver_name"), *ek)
    co = constructors.select("constructor_id", F.col("name").alias("team_name"), *ek)
    joined = r.join(dr, ["driver_id", *ek]).join(co, ["constructor_id", *ek]).join(ra, ["race_id", *ek])
    return joined.withColumn("calculated_points", position_score("position", 10))
