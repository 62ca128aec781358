"""Merging a backlog of snapshots at once, without letting it decide where it contradicts itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.operators.changes import merge_columns
from dropline.plans.racing.pipeline import RacingLake
from dropline.sinks.tables import cut_lineage, write_snapshot
from dropline.sources.raw import DropTables


def row_versions(backlog: DataFrame, key: str, date: str = "file_date") -> DataFrame:
    """The different rows of a backlog, each once with its latest date; ``__versions`` counts those of its key.

    Rows that differ in ``date`` only are one version; NULL equals NULL.
    """
    columns = [c for c in backlog.columns if c != date]
    rows = backlog.groupBy(*columns).agg(F.max(date).alias(date))
    counts = rows.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("__versions"))
    return rows.join(counts, F.col(key) == F.col("__key")).select(*backlog.columns, "__versions")


def merge_backlog(backlog: DataFrame, table: str, held_table: str, key: str) -> DataFrame:
    """Merges a backlog into a stored table; keys with several versions go to ``held_table`` instead.

    Returns ``key, versions, outcome`` for every key of either side: ``held back``, ``updated``, ``inserted`` or
    ``kept``.  The merge itself refuses a key with several versions before anything is written.
    """
    spark = backlog.sparkSession
    rows = cut_lineage(row_versions(backlog, key))
    stored = cut_lineage(spark.table(table))
    single = rows.where("__versions = 1").drop("__versions")
    merged = merge_columns(stored, single, [key], [c for c in stored.columns if c != key])
    write_snapshot(rows.where("__versions > 1").drop("__versions"), held_table)
    write_snapshot(merged, table)
    outcome = (F.when(F.col("versions") > 1, "held back").when(F.col("versions") == 0, "kept")
               .when(F.col("__stored"), "updated").otherwise("inserted"))
    sides = stored.select(key, F.lit(0).cast("bigint").alias("__versions"), F.lit(True).alias("__in")).unionByName(
        rows.select(key, "__versions", F.lit(False).alias("__in")))
    return (sides.groupBy(key).agg(F.max("__versions").alias("versions"), F.max("__in").alias("__stored"))
            .select(key, "versions", outcome.alias("outcome")))


def merge_driver_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """All later driver snapshots merged into the first one at once, and what became of every driver."""
    lake = RacingLake(spark, DropTables(spark, folder))
    drivers = lake.source.read("drivers")
    first = drivers.agg(F.min("file_date")).first()[0]
    table, held = lake.processed.table("drivers_merged"), lake.processed.table("drivers_held_back")
    write_snapshot(drivers.where(F.col("file_date") == first), table)
    outcomes = merge_backlog(drivers.where(F.col("file_date") > first), table, held, "driverId")
    stored = spark.table(table).groupBy("driverId").agg(F.max(F.struct("file_date", "number", "nationality")).alias("row"))
    return outcomes.join(stored, "driverId", "left").select("driverId", "versions", "outcome", "row.number", "row.nationality")


MERGE_DRIVER_BACKLOG_SQL = """WITH stored AS (SELECT DISTINCT driverId, number, nationality FROM drivers
    WHERE file_date = (SELECT min(file_date) FROM drivers)),
versions AS (SELECT DISTINCT * EXCLUDE (file_date) FROM drivers WHERE file_date > (SELECT min(file_date) FROM drivers)),
backlog AS (SELECT driverId, count(*) AS versions, any_value(struct_pack(number, nationality)) AS row FROM versions GROUP BY driverId)
SELECT driverId, coalesce(b.versions, 0) AS versions,
    CASE WHEN b.versions > 1 THEN 'held back' WHEN b.versions IS NULL THEN 'kept' WHEN s.driverId IS NULL THEN 'inserted'
        ELSE 'updated' END AS outcome,
    CASE WHEN b.versions = 1 THEN b.row.number ELSE s.number END AS number,
    CASE WHEN b.versions = 1 THEN b.row.nationality ELSE s.nationality END AS nationality
FROM stored s FULL JOIN backlog b USING (driverId)"""
