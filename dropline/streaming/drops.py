"""Streaming versions of the incremental loads.

Drops arrive as files in a landing folder (one folder per drop).  A file
stream reads them with a checkpointed offset log, and ``foreachBatch``
merges each micro-batch into a partitioned table.  The merges are
idempotent and independent of arrival order: per key the row with the
latest (or, for first-seen semantics, the earliest) drop date wins, and a
re-delivered batch replaces its own rows instead of adding them again.  So
a restart from the checkpoint, or a batch retried after an executor loss,
leaves the same table as one uninterrupted run.  The table itself is the
state, so it grows with the data rather than with executor memory.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dropline.operators.changes import dedupe_by_key, null_safe_semi
from dropline.operators.conform import stamp_lineage
from dropline.plans.racing.marts import driver_standings, enrich_results
from dropline.plans.racing.specs import SPECS, with_race_block
from dropline.sinks.tables import (
    _insert_overwrite_dynamic,
    cut_lineage,
    restrict_to_partitions,
    write_partitioned,
)


def drop_stream(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Reads a landing folder as a stream.

    A micro-batch takes all that has arrived since the last one, so it holds whole drops if they are published
    before the stream runs.  A merge costs about the same for one drop as for many.
    """
    return spark.readStream.schema(schema).parquet(folder)


def run_available(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]) -> int:
    """Processes everything that has arrived, in micro-batches, then stops.

    Progress is kept in ``checkpoint``; a later call resumes after the last
    committed batch.  Returns the number of micro-batches run.
    """
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return len(q.recentProgress)


def _merge_latest(table: str, batch: DataFrame, keys: list[str], by: str, newest: bool = True) -> None:
    """Order-insensitive keyed merge of a batch into a partitioned table.

    Per key one row with the latest (``newest``) or earliest drop date wins;
    at equal dates the batch's rows replace the stored ones, so a repeated
    batch changes nothing.  Only partitions the batch touches are rewritten.
    """
    spark = batch.sparkSession
    if not spark.catalog.tableExists(table.replace("`", "")):
        base = batch.limit(0)
    else:
        batch = cut_lineage(batch)
        base = restrict_to_partitions(spark.table(table), batch, by)
    both = base.select(*batch.columns).withColumn("__src", F.lit(0)).unionByName(
        batch.withColumn("__src", F.lit(1)))
    order = F.col("file_date").desc() if newest else F.col("file_date").asc()
    ties = [F.col(c).asc_nulls_last() for c in sorted(batch.columns, key=lambda c: c != "milliseconds")]
    w = Window.partitionBy(*keys).orderBy(order, F.col("__src").desc(), *ties)
    kept = both.withColumn("__r", F.row_number().over(w)).where("__r = 1").drop("__r", "__src")
    if not spark.catalog.tableExists(table.replace("`", "")):
        write_partitioned(kept, table, by)
    else:
        _insert_overwrite_dynamic(cut_lineage(kept), table)


def results_upsert_handler(table: str, label: str, now: _dt.datetime | None = None):
    """foreachBatch handler: dedupes each drop by race and driver, then upserts by (result_id, race_id)."""
    spec = SPECS["results"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = spec.convert(batch)
        rows = dedupe_by_key(rows, ["file_date", "race_id", "driver_id"], [F.col("result_id").asc()])
        rows = stamp_lineage(rows, label, now).select(*spec.processed_columns)
        _merge_latest(table, with_race_block(rows), list(spec.keys), "race_block", newest=True)

    return handle


def lap_times_first_seen_handler(table: str):
    """foreachBatch handler: keeps, per (race, driver, lap), the row of the earliest drop."""
    spec = SPECS["lap_times"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = spec.convert(batch).select("race_id", "driver_id", "lap", "position", "milliseconds",
                                          "file_date").distinct()
        _merge_latest(table, with_race_block(rows), ["race_id", "driver_id", "lap"], "race_block", newest=False)

    return handle


def pit_stop_keys_handler(table: str):
    """foreachBatch handler: records each distinct (race, driver, stop, drop)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = with_race_block(SPECS["pit_stops"].convert(batch).select("race_id", "driver_id", "stop", "file_date")
                               .distinct())
        spark = rows.sparkSession
        if not spark.catalog.tableExists(table.replace("`", "")):
            write_partitioned(rows, table, "race_block")
            return
        rows = cut_lineage(rows)
        base = restrict_to_partitions(spark.table(table), rows, "race_block")
        merged = base.select(*rows.columns).unionByName(rows).distinct()
        _insert_overwrite_dynamic(cut_lineage(merged), table)

    return handle


def late_pit_stops(keys: DataFrame) -> DataFrame:
    """Stops that arrived in a later drop than their race's first stops."""
    first = F.min("file_date").over(Window.partitionBy("race_id"))
    return (keys.withColumn("first_file_date", first)
            .where(F.col("file_date") > F.col("first_file_date"))
            .select("race_id", "driver_id", "stop", "file_date", "first_file_date"))


def standings_handler(results_table: str, standings_table: str, dims: dict[str, DataFrame], label: str,
                      now: _dt.datetime | None = None):
    """foreachBatch handler: upserts the results, then recomputes the seasons the batch touches.

    A corrected result replaces its old row before the season is summed again,
    so the correction retracts the old contribution.
    """
    upsert = results_upsert_handler(results_table, label, now)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id)
        spark = batch.sparkSession
        seasons = (SPECS["results"].convert(batch).select("race_id").distinct()
                   .join(dims["races"].select("race_id", "race_year"), "race_id")
                   .select("race_year").distinct())
        stored = spark.table(results_table)
        rr = enrich_results(stored, dims["races"], dims["circuits"], dims["drivers"], dims["constructors"], now)
        rows = driver_standings(null_safe_semi(rr, seasons, ["race_year"]))
        if not spark.catalog.tableExists(standings_table.replace("`", "")):
            write_partitioned(rows, standings_table, "race_year")
        else:
            _insert_overwrite_dynamic(cut_lineage(rows), standings_table)

    return handle
