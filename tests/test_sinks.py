"""Table writes on small rows built here: zones, partition replacement, upserts."""

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from dropline.sinks.tables import (
    Zone,
    append_rows,
    create_table_as,
    drop_partitions,
    global_temp_view,
    merge_columns_table,
    permanent_view,
    register_external,
    reload_partitions,
    replace_partitions,
    session_conf,
    temp_view,
    upsert_table,
    write_external,
    write_partitioned,
    write_path,
    write_snapshot,
)


@pytest.fixture()
def zone(spark):
    root = tempfile.mkdtemp(prefix="zone-")
    return Zone(spark, f"t_{uuid.uuid4().hex[:8]}", root)


def bag(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_snapshot_partitioned_and_views(spark, zone):
    df = spark.createDataFrame([(1, 2020, "a"), (2, 2021, "b")], "id BIGINT, season INT, v STRING")
    write_snapshot(df, zone.table("flat"))
    write_partitioned(df, zone.table("parts"), "season")
    assert bag(zone.read("flat"), "id", "v") == bag(zone.read("parts"), "id", "v")
    with pytest.raises(Exception):
        create_table_as(df, zone.table("flat"))
    create_table_as(df.where("season = 2020"), zone.table("ctas"))
    assert zone.read("ctas").count() == 1
    name = temp_view(df, f"v_{uuid.uuid4().hex[:6]}")
    assert spark.sql(f"SELECT count(*) FROM {name} WHERE season = :s", args={"s": 2021}).first()[0] == 1
    assert spark.table(global_temp_view(df, f"g_{uuid.uuid4().hex[:6]}")).count() == 2
    view = f"{zone.database}.pv"
    permanent_view(spark, view, f"SELECT id FROM {zone.table('flat')} WHERE v = 'a'")
    assert spark.table(view).count() == 1


@pytest.mark.parametrize("write", ["whole", "replace", "upsert", "reload"])
def test_every_write_splits_a_partition_by_its_size(spark, zone, write):
    df = (spark.range(0, 40_000, 1, 8).withColumn("v", F.sha2(F.col("id").cast("string"), 256))
          .withColumn("season", F.when(F.col("id") % 20 != 0, 2020).otherwise((F.col("id") % 400).cast("int"))))
    table = zone.table("seasons")
    with session_conf(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "256kb"):
        write_partitioned(df if write == "whole" else df.where("id < 100"), table, "season")
        if write == "replace":
            replace_partitions(df, table, "season")
        elif write == "upsert":
            upsert_table(df, table, ["id", "season"], "season",
                         presorted=True)
        elif write == "reload":
            reload_partitions(df, table, "season", df.select("season").distinct())
    assert zone.read("seasons").count() == 40_000
    files = zone.read("seasons").select("season", F.input_file_name()).distinct()
    n = {r[0]: r[1] for r in files.groupBy("season").count().collect()}
    # Only seasons that were dealt to the same task as the large one are split with it.
    assert n.pop(2020) >= 4 and sum(files == 1 for files in n.values()) > len(n) / 2


def test_large_partition_is_written_by_several_tasks(spark, zone):
    df = spark.range(2000).withColumn("version", F.when(F.col("id") < 1900, 1).otherwise(2))
    write_partitioned(df, zone.table("wide"), "version", spread="id")
    stored = zone.read("wide")
    assert bag(stored, "id", "version") == bag(df, "id", "version")
    assert stored.where("version = 1").select(F.input_file_name()).distinct().count() > 1


def test_external_tables_keep_files(spark, zone):
    df = spark.createDataFrame([(1, "x, y"), (2, "z")], "id BIGINT, v STRING")
    path = tempfile.mkdtemp(prefix="ext-") + "/data"
    write_external(df, zone.table("ext"), path)
    spark.sql(f"DROP TABLE {zone.table('ext')}")
    assert spark.read.parquet(path).count() == 2
    csv = tempfile.mkdtemp(prefix="csv-") + "/raw"
    df.write.option("header", "true").csv(csv)
    register_external(spark, zone.table("raw_csv"), csv, "csv", "id BIGINT, v STRING", {"header": "true"})
    assert bag(zone.read("raw_csv"), "id", "v") == [(1, "x, y"), (2, "z")]
    out = tempfile.mkdtemp(prefix="path-") + "/p"
    write_path(df, out)
    assert spark.read.parquet(out).count() == 2


def test_append_keeps_duplicates(spark, zone):
    t = zone.table("app")
    rows = spark.createDataFrame([("a", 1)], "v STRING, id BIGINT")
    append_rows(spark, rows, t, "id BIGINT, v STRING")
    append_rows(spark, rows, t, "id BIGINT, v STRING")
    assert bag(zone.read("app"), "id", "v") == [(1, "a"), (1, "a")]


def test_replace_and_drop_partitions(spark, zone):
    t = zone.table("facts")
    base = spark.createDataFrame([(1, 10, "a"), (1, 11, "b"), (2, 20, "c"), (3, 30, "d")],
                                 "race BIGINT, id BIGINT, v STRING")
    replace_partitions(base, t, "race")
    replace_partitions(spark.createDataFrame([(1, 12, "new")], "race BIGINT, id BIGINT, v STRING"), t, "race")
    assert bag(zone.read("facts"), "race", "id", "v") == [(1, 12, "new"), (2, 20, "c"), (3, 30, "d")]
    drop_partitions(spark, t, "race", spark.createDataFrame([(2,)], "race BIGINT"))
    assert bag(zone.read("facts"), "race") == [(1,), (3,)]
    reload_partitions(spark.createDataFrame([(3, 31, "e")], "race BIGINT, id BIGINT, v STRING"), t, "race",
                      spark.createDataFrame([(3,)], "race BIGINT"))
    assert bag(zone.read("facts"), "race", "id", "v") == [(1, 12, "new"), (3, 31, "e")]


def test_upsert_table_touches_only_batch_partitions(spark, zone):
    t = zone.table("up")
    first = spark.createDataFrame([(1, 1, "a", "d1"), (1, 2, "b", "d1"), (2, 3, "c", "d1"), (2, None, "n", "d1")],
                                  "race BIGINT, id BIGINT, v STRING, file_date STRING")
    upsert_table(first, t, ["race", "id"], "race")
    later = spark.createDataFrame([(1, 2, "B", "d2"), (1, 4, "x", "d2"), (1, 4, "y", "d3"), (2, None, "n", "d2")],
                                  "race BIGINT, id BIGINT, v STRING, file_date STRING")
    upsert_table(later, t, ["race", "id"], "race")
    assert bag(zone.read("up"), "race", "id", "v") == sorted(
        [(1, 1, "a"), (1, 2, "B"), (1, 4, "y"), (2, 3, "c"), (2, None, "n"), (2, None, "n")], key=repr)


def test_merge_columns_table(spark, zone):
    t = zone.table("scored")
    ts = F.lit("2021-01-01 00:00:00").cast("timestamp")
    b1 = spark.createDataFrame([(2020, 1, 7, "x")], "season INT, id BIGINT, pts INT, name STRING")
    kw = dict(update_cols=["pts"], on_update={"updated": ts},
              on_insert={"created": ts, "updated": F.lit(None).cast("timestamp")},
              columns=("season", "id", "pts", "name", "created", "updated"))
    merge_columns_table(b1, t, ["id"], "season", **kw)
    b2 = spark.createDataFrame([(2020, 1, 9, "renamed"), (2020, 2, 1, "z")], "season INT, id BIGINT, pts INT, name STRING")
    merge_columns_table(b2, t, ["id"], "season", **kw)
    got = {r["id"]: r for r in zone.read("scored").collect()}
    assert got[1]["pts"] == 9 and got[1]["name"] == "x" and got[1]["updated"] is not None
    assert got[2]["updated"] is None and got[2]["created"] is not None


def test_listing_many_folders_takes_few_tasks(spark, zone):
    write_partitioned(spark.range(120).withColumn("k", F.col("id")), zone.table("folders"), "k")
    group = f"listing-{uuid.uuid4().hex}"
    spark.sparkContext.setJobGroup(group, "read a table of 120 folders")
    assert zone.read("folders").count() == 120
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    assert max(tracker.getStageInfo(s).numTasks for s in stages) < 60
