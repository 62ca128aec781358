"""Laps of all races: the lap chart, and when the laps that results report had arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropline.operators.dealing import deal_out
from dropline.plans.racing.sql_equivalents import LAST_DROP_CTE, RESULTS_STATE_CTES
from dropline.plans.racing.state import fact_upsert_state, last_drop
from dropline.sources.raw import DropTables


def chart(laps: DataFrame) -> DataFrame:
    """Elapsed time, place and gap to the leader after every lap, from raw lap drops.

    A lap counts as its latest drop has it, with the lowest time if that drop repeats it.  Once a driver lacks
    a lap or its time, nothing is known of the driver's laps from there on, and others are placed without them.
    """
    # With the time negated, the greatest pair is the latest drop's lowest time; a NULL time comes last.
    latest = F.max(F.struct("file_date", (-F.col("milliseconds").cast("bigint")).alias("negated")))
    rows = (laps.where("lap >= 1").repartition("raceId", "driverId")
            .groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap")
            .agg((-latest["negated"]).alias("ms")))
    so_far = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("elapsed_ms", F.when(F.count("ms").over(so_far) == F.col("lap"), F.sum("ms").over(so_far)))
    # NULLs sort last, so they are behind everyone who has a place.
    field = Window.partitionBy("race_id", "lap").orderBy(F.col("elapsed_ms").asc_nulls_last())
    known = F.col("elapsed_ms").isNotNull()
    return rows.select("race_id", "driver_id", "lap", "elapsed_ms", F.when(known, F.rank().over(field)).alias("place"),
                       (F.col("elapsed_ms") - F.first("elapsed_ms").over(field)).alias("gap_ms"))


def delivery(results: DataFrame, raw_results: DataFrame, raw_laps: DataFrame) -> DataFrame:
    """Per race: laps its results report, laps that arrived, and the drop that brought the last one needed.

    ``results`` is the processed table; the raw drops say what came when.  A driver is complete as soon as
    as many different laps have arrived as the driver's result reports.
    """
    expected = (results.where("driver_id is not null and laps is not null").groupBy("race_id", "driver_id")
                .agg(F.min_by("laps", "result_id").cast("bigint").alias("expected")))
    arrived = (deal_out(raw_laps, "raceId", "driverId")
               .groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap")
               .agg(F.min("file_date").alias("arrived_on")))
    in_order = Window.partitionBy("race_id", "driver_id").orderBy("arrived_on", "lap")
    drivers = (expected.join(arrived.withColumn("number", F.row_number().over(in_order)), ["race_id", "driver_id"], "left")
               .groupBy("race_id", "driver_id", "expected")
               .agg(F.count("number").alias("delivered"),
                    F.max(F.when(F.col("number") == F.col("expected"), F.col("arrived_on"))).alias("complete_on")))
    incomplete = F.count_if(F.col("delivered") < F.col("expected"))
    races = drivers.groupBy("race_id").agg(
        F.sum("expected").alias("expected_laps"), F.sum("delivered").alias("delivered_laps"),
        incomplete.alias("incomplete_drivers"), F.when(incomplete == 0, F.max("complete_on")).alias("complete_on"))
    reported = raw_results.groupBy(F.col("raceId").alias("race_id")).agg(F.min("file_date").alias("results_on"))
    return races.join(reported, "race_id").select(
        "race_id", "expected_laps", "delivered_laps", "incomplete_drivers", "results_on", "complete_on")


# Queries over the raw drops in a folder --------------------------------------

def lap_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's elapsed time, place and gap to the leader after every lap of every race."""
    return chart(DropTables(spark, folder).read("lap_times"))


def lap_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """When every race's laps had fully arrived, and which races still lack some."""
    source = DropTables(spark, folder)
    return delivery(fact_upsert_state(source, "results", last_drop(source)), source.read("results"), source.read("lap_times"))


LAP_CHART_SQL = """WITH chosen AS (SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds AS ms FROM lap_times WHERE lap >= 1
    QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC, milliseconds NULLS LAST) = 1),
timed AS (SELECT c.race_id, c.driver_id, c.lap, CASE WHEN count(e.ms) = c.lap THEN CAST(sum(e.ms) AS BIGINT) END AS elapsed_ms
    FROM chosen c JOIN chosen e ON e.race_id = c.race_id AND e.driver_id = c.driver_id AND e.lap <= c.lap
    GROUP BY c.race_id, c.driver_id, c.lap)
SELECT t.race_id, t.driver_id, t.lap, t.elapsed_ms,
    CASE WHEN t.elapsed_ms IS NOT NULL THEN 1 + count(o.elapsed_ms) FILTER (o.elapsed_ms < t.elapsed_ms) END AS place,
    t.elapsed_ms - min(o.elapsed_ms) AS gap_ms
FROM timed t JOIN timed o ON o.race_id = t.race_id AND o.lap = t.lap GROUP BY t.race_id, t.driver_id, t.lap, t.elapsed_ms"""

LAP_DELIVERY_AUDIT_SQL = f"""WITH {LAST_DROP_CTE},
{RESULTS_STATE_CTES},
expected AS (SELECT race_id, driver_id, laps FROM res_state WHERE driver_id IS NOT NULL AND laps IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id) = 1),
dates AS (SELECT DISTINCT file_date AS d FROM lap_times),
arrived AS (SELECT e.race_id, e.driver_id, d, count(DISTINCT l.lap) AS n FROM expected e CROSS JOIN dates
    JOIN lap_times l ON l.raceId = e.race_id AND l.driverId = e.driver_id AND l.file_date <= d GROUP BY ALL),
drivers AS (SELECT e.race_id, e.driver_id, e.laps, coalesce(max(a.n), 0) AS delivered,
    min(a.d) FILTER (a.n >= e.laps AND e.laps > 0) AS complete_on
    FROM expected e LEFT JOIN arrived a ON a.race_id = e.race_id AND a.driver_id = e.driver_id GROUP BY ALL)
SELECT race_id, CAST(sum(laps) AS BIGINT) AS expected_laps, CAST(sum(delivered) AS BIGINT) AS delivered_laps,
    count(*) FILTER (delivered < laps) AS incomplete_drivers,
    (SELECT min(file_date) FROM results WHERE raceId = race_id) AS results_on,
    CASE WHEN count(*) FILTER (delivered < laps) = 0 THEN max(complete_on) END AS complete_on
FROM drivers GROUP BY race_id"""
