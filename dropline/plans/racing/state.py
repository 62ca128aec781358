"""Processed tables as of a drop, derived straight from the raw drops.

Loading drops one at a time (snapshot replace for dimensions, keyed upsert
or race replacement for facts) has a closed form that Spark computes in one
pass: a snapshot is the latest one on or before the drop; an upserted fact
keeps, per key, the rows of the latest drop holding it; a replaced fact
keeps, per race, the rows of the latest drop holding the race.  The
incremental jobs in :mod:`dropline.plans.racing.ingest` produce the same
tables drop by drop; these functions serve backfills and reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropline.operators.changes import dedupe_by_key, latest_per_key
from dropline.plans.racing.specs import DATASETS, SPECS
from dropline.sources.raw import rows_up_to, snapshot_as_of


def last_drop(source) -> str:
    """Latest drop date across all raw datasets (one small aggregate)."""
    dates = None
    for name in DATASETS:
        d = source.read(name).agg(F.max("file_date").alias("d"))
        dates = d if dates is None else dates.unionByName(d)
    return dates.agg(F.max("d")).first()[0]


def last_fact_drop(source, name: str = "results") -> str:
    """Latest drop that carried rows of a fact dataset."""
    return source.read(name).agg(F.max("file_date")).first()[0]


def dimension_as_of(source, name: str, d: str, distinct: bool = False) -> DataFrame:
    """Processed dimension rows of the latest snapshot on or before ``d``.

    ``distinct`` counts exact repeated lines once, as joins against the
    dimension need.
    """
    df = SPECS[name].convert(snapshot_as_of(source.read(name), d))
    return df.distinct() if distinct else df


def fact_batch(source, name: str, d: str | None = None, only_drop: bool = False,
               after: str | None = None) -> DataFrame:
    """Converted fact rows of the drops on or before ``d`` (or of drop ``d`` only,
    or of the drops after ``after``), prepared as each drop's upsert load prepares them.

    Results keep one row per race and driver per drop, the lowest result id
    (NULL drivers of one race form one group).  Lap times keep one row per race, driver
    and lap, the one with the lowest time.  The other facts count a drop's exact repeats
    once.  Rows are dealt out by race, which serves every later step on the fact's keys.
    """
    raw = source.read(name)
    if d is not None:
        raw = raw.where(F.col("file_date") == d) if only_drop else rows_up_to(raw, d)
    if after is not None:
        raw = raw.where(F.col("file_date") > after)
    df = SPECS[name].convert(raw)
    if name == "results":
        return dedupe_by_key(df.repartition("race_id"), ["file_date", "race_id", "driver_id"], [F.col("result_id").asc()])
    if name == "lap_times":
        return dedupe_by_key(df.repartition("race_id", "driver_id", "lap"), ["file_date", "race_id", "driver_id", "lap"],
                             [F.col("milliseconds").asc_nulls_last()])
    return df.repartition(*SPECS[name].keys).distinct()


def fact_upsert_state(source, name: str, d: str) -> DataFrame:
    """A fact table after upsert loads of every drop on or before ``d``."""
    return latest_per_key(fact_batch(source, name, d), list(SPECS[name].keys), "file_date")


def snapshot_for_each_drop(drops: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Maps each drop date to the latest snapshot date on or before it.

    Both inputs are one-column frames of dates (``file_date``); their size
    grows with calendar time, not with data volume.  A running ``last`` over
    the merged, ordered dates avoids a non-equi join.
    """
    tagged = (drops.select(F.col("file_date").alias("d"), F.lit(None).cast("string").alias("s"))
              .unionByName(snapshots.select(F.col("file_date").alias("d"), F.col("file_date").alias("s")))
              .groupBy("d").agg(F.max("s").alias("s")))
    w = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    return (tagged.withColumn("snapshot_date", F.last("s", ignorenulls=True).over(w))
                  .select(F.col("d").alias("file_date"), "snapshot_date"))
