"""Racing streams: result, lap time and pit stop drops loaded as they arrive.

Each job publishes the raw drops into a landing folder in two arrivals,
runs the stream over the first, stops, and restarts from the checkpoint for
the rest, so every run also exercises recovery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.plans.racing.pipeline import RacingLake, utc_now
from dropline.plans.racing.state import dimension_as_of, last_drop
from dropline.sources.landing import publish_drops
from dropline.sources.raw import DropTables
from dropline.streaming import drops as streaming


def _arrive_in_two_parts(lake: RacingLake, name: str, handler) -> None:
    raw = lake.source.read(name)
    dates = [r[0] for r in raw.select("file_date").distinct().orderBy("file_date").collect()]
    half = dates[len(dates) // 2] if dates else None
    landing = f"{lake.root}/landing/{name}"
    checkpoint = f"{lake.root}/checkpoints/{name}"
    schema = raw.schema
    publish_drops(raw.where(F.col("file_date") < half), landing)
    streaming.run_available(streaming.drop_stream(lake.spark, landing, schema), checkpoint, handler)
    publish_drops(raw.where(F.col("file_date") >= half), landing)
    streaming.run_available(streaming.drop_stream(lake.spark, landing, schema), checkpoint, handler)


def stream_results_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Result drops streamed into the processed results table by upsert, restarted once."""
    lake = RacingLake(spark, DropTables(spark, folder))
    table = lake.processed.table("results")
    _arrive_in_two_parts(lake, "results", streaming.results_upsert_handler(table, lake.label, utc_now()))
    return spark.table(table).select("result_id", "race_id", "driver_id", "position", "points", "file_date")


def stream_lap_times_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Lap times streamed into a table keeping each lap's first-seen row."""
    lake = RacingLake(spark, DropTables(spark, folder))
    table = lake.processed.table("lap_times_first_seen")
    _arrive_in_two_parts(lake, "lap_times", streaming.lap_times_first_seen_handler(table))
    return spark.table(table).select("race_id", "driver_id", "lap", "position", "milliseconds", "file_date")


def stream_pit_stops_late(spark: SparkSession, folder: str) -> DataFrame:
    """Pit stops streamed in; reports stops arriving after their race's first drop."""
    lake = RacingLake(spark, DropTables(spark, folder))
    table = lake.processed.table("pit_stop_arrivals")
    _arrive_in_two_parts(lake, "pit_stops", streaming.pit_stop_keys_handler(table))
    return streaming.late_pit_stops(spark.table(table))


def stream_driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Season driver standings kept current as result drops stream in."""
    lake = RacingLake(spark, DropTables(spark, folder))
    d = last_drop(lake.source)
    dims = {n: dimension_as_of(lake.source, n, d, distinct=True) for n in ("races", "circuits", "drivers",
                                                                           "constructors")}
    results = lake.processed.table("results")
    standings = lake.presentation.table("driver_standings")
    _arrive_in_two_parts(lake, "results", streaming.standings_handler(results, standings, dims, lake.label,
                                                                      utc_now()))
    return spark.table(standings).select("driver_name", "race_year", "driver_nationality", "team",
                                         "total_points", "wins", "rank")
