"""What late corrections of results did to the championships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.operators.ranking import rank_in_group
from dropline.operators.totals import corrected, totals
from dropline.sinks.tables import cut_lineage
from dropline.sources.raw import DropTables

_SEASON = ["race_year", "driver_id"]


def season_changes(results: DataFrame, races: DataFrame) -> DataFrame:
    """Drivers whose points or rank in a season differ between results as first delivered and as last corrected.

    ``results`` and ``races`` are raw drops.  One result counts per race and driver, the one with the lowest id.  Only
    changed results are summed for the corrected standings; the rest of a season keeps its total.
    """
    seasons = races.groupBy("raceId").agg(F.max_by("year", "file_date").alias("race_year")).where("race_year is not null")
    state = F.struct("raceId", "driverId", "points")
    versions = results.groupBy("resultId").agg(F.min_by(state, "file_date").alias("first"), F.max_by(state, "file_date").alias("last"))

    def counted(version: str, sign: int) -> DataFrame:
        return (versions.select("resultId", f"{version}.*").where("driverId is not null").groupBy("raceId", "driverId")
                .agg(F.min_by(F.struct("points"), "resultId")["points"].alias("points"))
                .withColumn("sign", F.lit(sign)))

    first = counted("first", 1).join(seasons, "raceId").withColumnRenamed("driverId", "driver_id")
    points = {"points": F.col("points")}
    known = cut_lineage(totals(first, _SEASON, points))
    signed = (counted("first", -1).unionByName(counted("last", 1)).groupBy("raceId", "driverId", "points")
              .agg(F.sum("sign").alias("sign")).where("sign <> 0"))
    changes = cut_lineage(totals(signed.join(seasons, "raceId").withColumnRenamed("driverId", "driver_id"), _SEASON, points, "sign"))

    def standing(sums: DataFrame, name: str) -> DataFrame:
        touched = sums.join(changes.select("race_year").distinct(), "race_year", "left_semi")
        return rank_in_group(touched, ["race_year"], "points_sum").select(
            *_SEASON, F.col("points_sum").alias(f"{name}_points"), F.col("rank").alias(f"{name}_rank"))

    both = standing(known, "first").join(standing(corrected(known, changes, _SEASON), "corrected"), _SEASON, "full_outer")
    return both.where(~F.col("first_points").eqNullSafe(F.col("corrected_points"))
                      | ~F.col("first_rank").eqNullSafe(F.col("corrected_rank")))


def standings_before_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Whose season points or championship rank changed through late corrections, titles won or lost included."""
    source = DropTables(spark, folder)
    return season_changes(source.read("results"), source.read("races")).select(
        *_SEASON, "first_points", "first_rank", "corrected_points", "corrected_rank")


def _standing_sql(name: str, order: str) -> str:
    return f"""{name} AS (SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY points DESC) AS INTEGER) AS rank FROM (
    SELECT s.race_year, r.driverId AS driver_id, sum(coalesce(CAST(r.points AS DOUBLE), 0)) AS points
    FROM (SELECT * FROM (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date {order}) = 1)
        WHERE driverId IS NOT NULL QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId) = 1) r
    JOIN seasons s ON s.raceId = r.raceId GROUP BY ALL))"""


STANDINGS_BEFORE_CORRECTIONS_SQL = f"""WITH seasons AS (SELECT raceId, year AS race_year FROM races
    QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1 AND year IS NOT NULL),
{_standing_sql("f", "ASC")},
{_standing_sql("c", "DESC")}
SELECT coalesce(f.race_year, c.race_year) AS race_year, coalesce(f.driver_id, c.driver_id) AS driver_id,
    f.points AS first_points, f.rank AS first_rank, c.points AS corrected_points, c.rank AS corrected_rank
FROM f FULL JOIN c ON f.race_year = c.race_year AND f.driver_id = c.driver_id
WHERE f.points IS DISTINCT FROM c.points OR f.rank IS DISTINCT FROM c.rank"""
