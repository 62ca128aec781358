"""When ids were listed in a series of full snapshots, and since when all of several were."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def presence(snapshots: DataFrame, ids: list[str], name: str, date: str = "file_date") -> DataFrame:
    """``(*ids, <name>_from, <name>_to)``: the periods in which snapshots list the ids.

    A period starts with a snapshot and ends with the first later one that lacks the ids; an open end is NULL.
    Repeated rows count once, and a NULL id is never present.
    """
    every = Window.orderBy(date)       # one row per snapshot date
    dates = snapshots.select(date).distinct().select(
        date, F.row_number().over(every).alias("__n"), F.lead(date).over(every).alias("__next"))
    rows = snapshots.select(*ids, date).dropna(subset=ids).distinct().join(dates, date)
    # Numbers of snapshots in a row grow as fast as the rows that list the ids.
    run = F.col("__n") - F.row_number().over(Window.partitionBy(*ids).orderBy("__n"))
    return (rows.withColumn("__run", run).groupBy(*ids, "__run")
            .agg(F.min(date).alias(f"{name}_from"), F.max_by("__next", "__n").alias(f"{name}_to")).drop("__run"))


def common_period(names: list[str]) -> tuple[Column, Column]:
    """Start and end of the time in which the periods of all ``names`` overlap; empty unless start < end or it's open."""
    return (F.greatest(*[F.col(f"{n}_from") for n in names]), F.least(*[F.col(f"{n}_to") for n in names]))
