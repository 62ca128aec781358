"""Day-by-day driver merges with created and updated stamps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.sinks.tables import Zone, cut_lineage, write_snapshot
from dropline.operators.changes import merge_columns

DRIVER_AUDIT_DDL = ("driverId BIGINT, dob DATE, forename STRING, surname STRING, createdDate DATE, "
                    "updatedDate DATE")


def merge_driver_days(spark: SparkSession, zone: Zone, days: list[tuple[_dt.date, DataFrame]],
                      table: str = "drivers_audit") -> DataFrame:
    """Merges each day's drivers into an audit table on ``driverId``, in order.

    A match updates only birth date and names and stamps ``updatedDate``
    with the day; a new id is inserted with ``createdDate`` set and
    ``updatedDate`` NULL.  Each day's rows need ``driverId``, ``dob`` (date
    text; the missing marker or bad text becomes NULL), ``forename`` and
    ``surname``.
    """
    name = zone.table(table)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({DRIVER_AUDIT_DDL}) USING parquet")
    for day, rows in days:
        src = rows.select("driverId", F.call_function("try_to_date", F.col("dob"), F.lit("yyyy-MM-dd")).alias("dob"),
                          "forename", "surname").distinct()
        stamp = F.lit(day).cast("date")
        merged = merge_columns(spark.table(name), src, ["driverId"], ["dob", "forename", "surname"],
                               on_update={"updatedDate": stamp},
                               on_insert={"createdDate": stamp, "updatedDate": F.lit(None).cast("date")})
        write_snapshot(cut_lineage(merged), name)
    return spark.table(name)
