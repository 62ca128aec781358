"""Erasure, late matches and score audits: on rows made up by hand, and against their plain-SQL statements."""

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from dropline.operators.differences import classify_differences, differing_groups
from dropline.operators.presence import presence
from dropline.sinks.tables import Zone


def bag(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture()
def zone(spark):
    return Zone(spark, f"t_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(prefix="zone-"))


def test_presence_ends_where_a_snapshot_lacks_the_id(spark):
    listed = {"d1": [1, 2], "d2": [2, 2, None], "d3": [1, 2], "d4": [1]}
    df = spark.createDataFrame([(i, d) for d, ids in listed.items() for i in ids], "id INT, file_date STRING")
    assert bag(presence(df, ["id"], "x"), "id", "x_from", "x_to") == [(1, "d1", "d2"), (1, "d3", None), (2, "d1", "d4")]


class Drops:
    """Raw dimension snapshots made up for the test: which ids each date lists."""

    def __init__(self, spark, data_dir, **listed):
        self.spark, self.folder, self.listed = spark, data_dir / "sf0.001", listed

    def read(self, name):
        key, dates = self.listed[name]
        like = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        rows = self.spark.createDataFrame([(i, d) for d, ids in dates.items() for i in ids], "id BIGINT, d STRING")
        values = {key: F.col("id"), "file_date": F.col("d")}
        if name == "races":
            values["circuitId"] = F.col("id") + 100
        return rows.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in like.schema])


def test_differences_have_a_class_each(spark):
    schema = "k INT, season INT, position INT, points INT"
    stored = spark.createDataFrame([(1, 2020, 1, 25), (2, 2020, 2, None), (3, 2021, 3, 15), (4, 2022, 4, 12), (5, None, 5, 10)], schema)
    expected = spark.createDataFrame([(1, 2020, 1, 25), (2, 2020, 2, None), (3, 2021, 3, 16), (6, 2023, 1, None), (5, None, 6, 10)], schema)
    assert bag(differing_groups(stored, expected, "season", ["k", "position", "points"]), "season") == sorted(
        [(2021,), (2022,), (2023,), (None,)], key=repr)
    found = classify_differences(stored, expected, ["k"], ["position", "points"])
    assert [tuple(r) for r in found.orderBy("k").collect()] == [
        (3, "changed", 3, 15, 3, 16), (4, "stale", 4, 12, None, None), (5, "changed", 5, 10, 6, 10),
        (6, "missing", None, None, 1, None)]
