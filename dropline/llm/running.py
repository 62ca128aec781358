"""Running totals over groups of any size, without bringing a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: str, part: Column, order: list[Column], value: Column,
                  name: str = "before") -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over earlier rows of the same ``group``.

    Rows are ordered by ``part`` first, then by ``order``.  Each (group, part) is summed where it
    lies; only one row per part takes part in the running total over a group.  Choose ``part`` so
    that a part stays small: the parts of a group are what grows with it.  Null groups are a group.
    """
    rows = rows.withColumn("_part", part).withColumn("_value", value)
    totals = rows.groupBy(group, "_part").agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col(group).alias("_group"), F.col("_part").alias("_p"),
                            F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = (Window.partitionBy(group, "_part").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_p")))
            .withColumn(name, F.col("_offset") + F.col("_inside"))
            .drop("_part", "_value", "_inside", "_group", "_p", "_offset"))
