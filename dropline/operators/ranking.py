"""Standings, dominance and top-k for any entity, period and measure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_in_group(df: DataFrame, by: list[str], measure: str, name: str = "rank") -> DataFrame:
    """Rank by ``measure`` descending within each group; ties share and leave a gap."""
    w = Window.partitionBy(*by).orderBy(F.col(measure).desc())
    return df.withColumn(name, F.rank().over(w))


def rank_global(df: DataFrame, measure: str, name: str = "rank") -> DataFrame:
    """Rank across all rows.  Runs in one task: apply it to aggregated rows only."""
    return df.withColumn(name, F.rank().over(Window.orderBy(F.col(measure).desc())))


def top_k_with_ties(df: DataFrame, measure: str, k: int, by: list[str] | None = None,
                    name: str = "rank") -> DataFrame:
    """Rows ranked k or better, so ties at the cut may give more than k rows."""
    ranked = rank_in_group(df, by, measure, name) if by else rank_global(df, measure, name)
    return ranked.where(F.col(name) <= k)


def score_stats(df: DataFrame, key: str | list[str], score: str, min_rows: int = 0,
                prefix: str = "total") -> DataFrame:
    """Count, total and mean of ``score`` per key, keeping keys with enough rows."""
    keys = [key] if isinstance(key, str) else list(key)
    return (df.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias(f"{prefix}_races"),
                   F.sum(score).cast("bigint").alias(f"{prefix}_points"))
              .where(F.col(f"{prefix}_races") >= min_rows)
              .withColumn("avg_points", F.col(f"{prefix}_points") / F.col(f"{prefix}_races")))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; NULL does not count."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def touched_groups(batch: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct group values a batch touches, kept as a DataFrame."""
    return batch.select(*cols).distinct()


def refresh_groups(all_rows: DataFrame, batch: DataFrame, cols: list[str]) -> DataFrame:
    """All rows of the groups a batch touches (a NULL group value is a group too)."""
    from dropline.operators.changes import null_safe_semi
    return null_safe_semi(all_rows, touched_groups(batch, cols), cols)
