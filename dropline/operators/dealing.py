"""Whole tables dealt out to tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task is given to group or sort.
ROWS_PER_TASK = 1_000_000


def deal_out(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` in one task, and more tasks the more rows there are.

    Narrow rows compress so well that tasks cut by their shuffled bytes hold millions of them, which take far
    more memory once they are grouped.  The rows are counted first: use this on a stored table, where that is quick.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
    return df.repartition(tasks, *keys)
