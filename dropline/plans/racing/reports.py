"""Ranking reports over the scored top-ten table and the season standings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropline.operators.ranking import rank_global, score_stats


def dominant_drivers(scored: DataFrame, min_races: int = 50) -> DataFrame:
    """Drivers with at least ``min_races`` top-ten finishes: count, total, mean; best mean first."""
    return (score_stats(scored, "driver_name", "calculated_points", min_races)
            .orderBy(F.col("avg_points").desc()))


def dominant_teams(scored: DataFrame, years: tuple[int, int] = (2001, 2011),
                   min_races: int = 100) -> DataFrame:
    """The same per team, within an inclusive range of seasons; each car's finish counts."""
    rows = scored.where(F.col("race_year").between(years[0], years[1]))
    return (score_stats(rows, "team_name", "calculated_points", min_races)
            .orderBy(F.col("avg_points").desc()))


def team_total_wins(constructor_standings: DataFrame) -> DataFrame:
    """All-time wins per team from season standings, most first."""
    return (constructor_standings.groupBy("team")
            .agg(F.coalesce(F.sum("wins"), F.lit(0)).cast("bigint").alias("total_wins"))
            .orderBy(F.col("total_wins").desc()))


def dominant_drivers_ranked(scored: DataFrame, min_races: int = 50) -> DataFrame:
    """Dominant drivers ranked by mean score.

    The threshold applies before the rank, so excluded drivers take no rank.
    The rank is global but runs over one row per driver, never over raw rows.
    """
    stats = score_stats(scored, "driver_name", "calculated_points", min_races)
    return rank_global(stats, "avg_points", "driver_rank").orderBy(F.col("avg_points").desc())


def top_driver_seasons(scored: DataFrame, k: int = 10, min_races: int = 50) -> DataFrame:
    """Per-season count, total and mean for the all-time top ``k`` drivers, ties at the cut kept."""
    top = (dominant_drivers_ranked(scored, min_races).where(F.col("driver_rank") <= k)
           .select(F.col("driver_name").alias("_top")))
    rows = scored.join(top, scored["driver_name"].eqNullSafe(top["_top"]), "left_semi")
    return (score_stats(rows, ["race_year", "driver_name"], "calculated_points", 0)
            .orderBy(F.col("race_year").asc(), F.col("avg_points").desc()))
