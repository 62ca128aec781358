"""Row-level changes as pure DataFrame functions.

Each function returns the new state of a table; the sinks decide how much of
the table to rewrite.  Keys compare with ``=``, so a NULL key never matches:
such a row is inserted on every load and never replaced, as a SQL MERGE does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _any_null(keys: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def dedupe_by_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first by ``order``; remaining ties broken by every column.

    NULL key values form one group, as GROUP BY treats them.  The full
    tie-break makes the choice deterministic, so a retried task picks the
    same row.
    """
    tie = [F.col(c).asc_nulls_first() for c in df.columns]
    w = Window.partitionBy(*keys).orderBy(*order, *tie)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def latest_per_key(df: DataFrame, keys: list[str], order_col: str = "file_date",
                   null_safe: bool = False) -> DataFrame:
    """The state a sequence of keyed upserts leaves behind, computed in one pass.

    Equivalent to merging the batches one at a time in ``order_col`` order
    with :func:`merge_upsert`: every non-NULL key keeps the rows of the latest
    batch that holds it.  Rows with a NULL key never match, so they all stay.
    Apply ``distinct()`` first where a batch's exact repeats count once.
    """
    newest = F.rank().over(Window.partitionBy(*keys).orderBy(F.col(order_col).desc()))
    kept = F.col("__r") == 1
    return df.withColumn("__r", newest).where(kept if null_safe else kept | _any_null(keys)).drop("__r")


def keep_latest_group(df: DataFrame, group_cols: list[str], order_col: str = "file_date") -> DataFrame:
    """Rows of the latest batch per group: the state partition replacement leaves.

    Replacing a group's rows with each new batch that holds the group means
    the group ends with exactly the rows of its latest batch, repeats included.
    The latest value per group is a partial (map-side) aggregate joined back,
    so a very large group is never gathered into one task.  NULL group values
    form one group.
    """
    latest = df.groupBy(*group_cols).agg(F.max(order_col).alias("__latest"))
    cond = reduce(lambda a, b: a & b,
                  [df[c].eqNullSafe(latest[c]) for c in group_cols]) & (df[order_col] == latest["__latest"])
    return df.join(latest, cond, "left_semi")


def null_safe_semi(df: DataFrame, keys: DataFrame, cols: list[str], how: str = "left_semi") -> DataFrame:
    """Semi (or anti) join on ``cols`` where NULL matches NULL."""
    k = keys.select(*[F.col(c).alias(f"__k_{c}") for c in cols]).distinct()
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(k[f"__k_{c}"]) for c in cols])
    return df.join(k, cond, how)


#: What a job fails with when nothing says which of several source rows a target row takes.
AMBIGUOUS_MERGE = "ambiguous merge: several source rows match one target row"


def _matched(rows_for_key: Column) -> Column:
    """Whether a target row has a source row; more than one is an error, raised by the task that finds it."""
    return F.when(rows_for_key > 1, F.raise_error(F.lit(AMBIGUOUS_MERGE)).cast("boolean")).otherwise(
        rows_for_key.isNotNull())


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str], null_safe: bool = False,
                 repeats: bool = False) -> DataFrame:
    """Matched target rows take every source column; new keys are inserted.

    Target rows whose key the source lacks stay.  Source columns missing from
    the target's schema are an error; target columns missing from the source
    become NULL on the new rows.  With ``null_safe`` a NULL key matches a NULL
    key, for tables that hold one row per key value, NULL included.

    Several source rows for one target row make the job fail, since nothing says
    which of them wins; for a new key all of them are inserted.  With ``repeats``
    they replace the target row together instead.
    """
    if null_safe and repeats:
        kept = null_safe_semi(target, source, keys, "left_anti")
    elif repeats:
        kept = target.join(source.select(*keys).where(~_any_null(keys)), keys, "left_anti")
    else:
        counted = source.groupBy(*[F.col(k).alias(f"__k_{k}") for k in keys]).agg(F.count(F.lit(1)).alias("__rows"))
        same = [target[k].eqNullSafe(counted[f"__k_{k}"]) if null_safe else target[k] == counted[f"__k_{k}"] for k in keys]
        kept = (target.join(counted, reduce(lambda a, b: a & b, same), "left")
                .where(~_matched(F.col("__rows"))).select(*[target[c] for c in target.columns]))
    return kept.unionByName(source, allowMissingColumns=True)


def merge_insert_only(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Adds source rows whose key the target lacks; changes nothing else."""
    new_rows = source.join(target.select(*keys).where(~_any_null(keys)), keys, "left_anti")
    return target.unionByName(new_rows, allowMissingColumns=True)


def merge_columns(target: DataFrame, source: DataFrame, keys: list[str],
                  update_cols: list[str], on_update: dict[str, Column] | None = None,
                  on_insert: dict[str, Column] | None = None) -> DataFrame:
    """A column-selective merge.

    On a key match only ``update_cols`` take the source value, plus the
    ``on_update`` stamps (for example an updated date), even when no value
    changed.  New keys are inserted with the source's columns and the
    ``on_insert`` stamps; target columns the source lacks are NULL.  Several
    source rows for one target row make the job fail; for a new key all of them
    are inserted.
    """
    on_update = on_update or {}
    on_insert = on_insert or {}
    s = source.withColumn("__rows", F.count(F.lit(1)).over(Window.partitionBy(*keys))).select(
        "__rows", *[F.col(c).alias(f"__s_{c}") for c in source.columns])
    cond = reduce(lambda a, b: a & b, [target[k] == s[f"__s_{k}"] for k in keys])
    joined = target.join(s, cond, "left")
    matched = _matched(F.col("__rows"))
    cols = []
    for c in target.columns:
        if c in on_update:
            cols.append(F.when(matched, on_update[c]).otherwise(F.col(c)).alias(c))
        elif c in update_cols:
            cols.append(F.when(matched, F.col(f"__s_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    updated = joined.select(*cols)
    types = dict(target.dtypes)
    new_rows = source.join(target.select(*keys).where(~_any_null(keys)), keys, "left_anti")
    ins = []
    for c in target.columns:
        if c in on_insert:
            ins.append(on_insert[c].cast(types[c]).alias(c))
        elif c in source.columns:
            ins.append(F.col(c).cast(types[c]).alias(c))
        else:
            ins.append(F.lit(None).cast(types[c]).alias(c))
    return updated.unionByName(new_rows.select(*ins))


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Sets columns where ``cond`` is true; an unknown condition changes nothing."""
    hit = F.coalesce(cond, F.lit(False))
    types = dict(df.dtypes)
    return df.withColumns({c: F.when(hit, v.cast(types[c])).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Removes rows where ``cond`` is true; an unknown condition keeps the row."""
    return df.where(~F.coalesce(cond, F.lit(False)))
