"""Comparing two tables that should agree, without joining what does agree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differing_groups(left: DataFrame, right: DataFrame, by: str, columns: list[str]) -> DataFrame:
    """Values of ``by`` whose rows differ in ``columns`` between the two tables.

    Each group is reduced to its number of rows and a checksum that doesn't depend on their order, so only
    one row per group is shuffled and compared.  NULL is a group.
    """
    def summed(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(F.col(by).alias(f"__{side}")).agg(
            F.count(F.lit(1)).alias(f"__n_{side}"),
            F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias(f"__sum_{side}"))

    a, b = summed(left, "a"), summed(right, "b")
    same = F.col("__n_a").eqNullSafe(F.col("__n_b")) & F.col("__sum_a").eqNullSafe(F.col("__sum_b"))
    return (a.join(b, F.col("__a").eqNullSafe(F.col("__b")), "full_outer").where(~same)
            .select(F.when(F.col("__n_a").isNull(), F.col("__b")).otherwise(F.col("__a")).alias(by)))


def classify_differences(stored: DataFrame, expected: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per key on which the tables disagree, with both sides' values.

    ``issue`` is ``stale`` if only ``stored`` has the key, ``missing`` if only ``expected`` has it, and
    ``changed`` if their values differ; two NULLs are equal.  Each side must hold a key at most once.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[F.col(c).alias(f"{name}_{c}") for c in keys + values], F.lit(True).alias(f"__{name}"))

    def all_equal(columns: list[str]):
        return reduce(lambda a, b: a & b, [F.col(f"stored_{c}").eqNullSafe(F.col(f"expected_{c}")) for c in columns])

    both = side(stored, "stored").join(side(expected, "expected"), all_equal(keys), "full_outer")
    issue = (F.when(F.col("__expected").isNull(), "stale").when(F.col("__stored").isNull(), "missing")
             .when(~all_equal(values), "changed"))
    return (both.withColumn("issue", issue).where("issue is not null")
            .select(*[F.when(F.col("__stored").isNull(), F.col(f"expected_{k}")).otherwise(F.col(f"stored_{k}")).alias(k)
                      for k in keys],
                    "issue", *[f"stored_{v}" for v in values], *[f"expected_{v}" for v in values]))
