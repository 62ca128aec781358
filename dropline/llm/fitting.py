"""Fitting models on bounded samples in tasks, so the driver holds neither texts nor work."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Model = TypeVar("Model")


def sample_by_hash(rows: DataFrame, n: int, key: str = "doc_id") -> DataFrame:
    """The ``n`` rows whose ``key`` has the smallest hash, or all if there are fewer.

    Hashes alone find the cut, so only the texts of the sample are shuffled, however many rows there are.
    """
    place = F.xxhash64(key)
    last = rows.select(place.alias("place")).orderBy("place").limit(n).agg(F.max("place")).first()[0]
    return rows.where(F.lit(False) if last is None else place <= last).orderBy(place, key).limit(n)


def sample_of_each(rows: DataFrame, n: int, group: str, key: str = "doc_id") -> DataFrame:
    """For every value of ``group``, the ``n`` rows whose ``key`` has the smallest hash, or all if there are fewer.

    Counts per range of hashes show where each group is cut, so hardly more than the sample is shuffled.
    """
    hashed = rows.withColumn("_place", F.xxhash64(key)).withColumn("_range", F.shiftright("_place", 52))
    order = Window.partitionBy(group)
    before = F.sum("_n").over(order.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    cuts = (hashed.groupBy(group, "_range").agg(F.count("*").alias("_n")).withColumn("_before", F.coalesce(before, F.lit(0)))
            .where(F.col("_before") < n).groupBy(group).agg(F.max("_range").alias("_last")))
    near = hashed.join(F.broadcast(cuts), group).where("_range <= _last")
    return (near.withColumn("_rank", F.row_number().over(order.orderBy("_place", key)))
            .where(F.col("_rank") <= n).select(rows.columns))


def fit_each(sample: DataFrame, group: str, fit: Callable[[list[dict]], Model]) -> dict[str, Model]:
    """``fit`` applied to the rows of every value of ``group`` apart, each of which must be bounded."""
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        return pa.table({"name": pa.array([key[0].as_py()], pa.string()),
                         "model": pa.array([pickle.dumps(fit(rows.to_pylist()))], pa.binary())})

    found = sample.groupBy(group).applyInArrow(run, "name string, model binary").collect()
    return {name: pickle.loads(model) for name, model in found}


def fit_in_task(sample: DataFrame, fit: Callable[[list[dict]], Model]) -> Model:
    """``fit`` applied to the rows of ``sample``, which must be bounded; only the model returns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(rows))], pa.binary())], names=["model"])

    found = sample.coalesce(1).mapInArrow(run, "model binary").first()
    return pickle.loads(found[0]) if found else fit([])
