"""Totals per group that corrections update, without summing the unchanged rows again.

A correction takes the old row's share out of its group and adds the new one's, which may belong to another
group.  Totals therefore carry their numbers of rows and of values: a group without rows is gone, and a sum without
values is NULL.  Sums are exact for values that doubles hold exactly, such as halves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def totals(rows: DataFrame, by: list[str], values: dict[str, Column], weight: str | None = None) -> DataFrame:
    """``by``, ``rows``, and per value its ``<name>_sum`` and ``<name>_count``.

    ``weight`` names a column of signs, as history rows have: +1 adds a row, -1 takes it out.
    """
    sign = F.col(weight) if weight else F.lit(1)
    columns = [F.sum(sign).alias("rows")]
    for name, value in values.items():
        columns += [F.sum(F.coalesce(value.cast("double"), F.lit(0.0)) * sign).alias(f"{name}_sum"),
                    F.sum(F.when(value.isNotNull(), sign).otherwise(0)).alias(f"{name}_count")]
    return rows.groupBy(*by).agg(*columns)


def corrected(known: DataFrame, changes: DataFrame, by: list[str]) -> DataFrame:
    """Known totals with the totals of signed changes added; both as :func:`totals` returns them."""
    both = known.unionByName(changes)
    return both.groupBy(*by).agg(*[F.sum(c).alias(c) for c in known.columns if c not in by]).where("rows > 0")


def value_of(name: str) -> Column:
    """The sum of a value as SQL defines it: NULL if there was none."""
    return F.when(F.col(f"{name}_count") > 0, F.col(f"{name}_sum"))
