"""Raw drops exported in their delivered formats read back unchanged."""

import json
import random
import tempfile
import uuid

import pytest
from dropline.sources.raw import DropTables, snapshot_as_of


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return DropTables(spark, str(data_dir / "odd"))


def _bag(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_snapshot_as_of_picks_latest_earlier_snapshot(spark, tables):
    raw = tables.read("circuits")
    dates = sorted(r[0] for r in raw.select("file_date").distinct().collect())
    got = {r[0] for r in snapshot_as_of(raw, dates[1]).select("file_date").distinct().collect()}
    assert got == {dates[1]}
    assert snapshot_as_of(raw, "1999-01-01").count() == 0


def test_a_dataset_is_asked_for_its_schema_once(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/numbers.parquet")
    source = DropTables(spark, str(tmp_path))
    group = f"schema-{uuid.uuid4().hex}"
    spark.sparkContext.setJobGroup(group, "read a dataset twice")
    first, again = source.read("numbers"), source.read("numbers")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) == 1
    assert first.schema == again.schema and again.count() == 3
