"""Generic operators on small rows built here, including NULL keys and repeats."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dropline.functions import combine_date_time, full_name, lenient_date, lenient_int, position_score
from dropline.operators.changes import (
    dedupe_by_key,
    delete_where,
    keep_latest_group,
    latest_per_key,
    merge_columns,
    merge_insert_only,
    merge_upsert,
    update_where,
)
from dropline.operators.conform import rename_columns, snake_case
from dropline.operators.ranking import rank_global, rank_in_group, top_k_with_ties


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_lenient_int_and_date(spark):
    df = spark.createDataFrame([("12",), (" 7 ",), ("\\N",), ("",), ("1.5",), ("TBC",), (None,), ("99999999999",)], "v STRING")
    got = [r[0] for r in df.select(lenient_int("v")).collect()]
    assert got == [12, 7, None, None, None, None, None, None]
    d = spark.createDataFrame([("2001-02-03",), ("2001-02-30",), ("\\N",), ("x",)], "v STRING")
    assert [r[0] for r in d.select(lenient_date("v")).collect()] == [dt.date(2001, 2, 3), None, None, None]


def test_combine_date_time_and_names(spark):
    df = spark.createDataFrame([("2020-05-01", "14:10:00", "Ann", "Lee"), ("2020-05-01", "TBC", None, "Solo"),
                                ("2020-05-01", "\\N", "Bo", None)], "d STRING, t STRING, f STRING, s STRING")
    out = df.select(combine_date_time("d", "t").alias("ts"), full_name("f", "s").alias("n")).collect()
    assert out[0]["ts"] == dt.datetime(2020, 5, 1, 14, 10) and out[0]["n"] == "Ann Lee"
    assert out[1]["ts"] is None and out[1]["n"] is None
    assert out[2]["ts"] is None and out[2]["n"] is None


def test_position_score(spark):
    df = spark.createDataFrame([(1,), (10,), (None,)], "p INT")
    assert [r[0] for r in df.select(position_score("p")).collect()] == [10, 1, None]


def test_snake_case_and_rename(spark):
    assert snake_case("fastestLapSpeed") == "fastest_lap_speed"
    assert snake_case("q1") == "q1"
    df = spark.createDataFrame([(1, 2)], "raceId INT, positionOrder INT")
    assert rename_columns(df, {"raceId": "race"}).columns == ["race", "position_order"]


def test_merge_upsert_null_key_and_missing_rows(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k INT, v STRING")
    source = spark.createDataFrame([(2, "B"), (3, "c"), (None, "m")], "k INT, v STRING")
    out = merge_upsert(target, source, ["k"])
    assert rows(out, "k", "v") == sorted([(1, "a"), (2, "B"), (3, "c"), (None, "n"), (None, "m")], key=repr)


@pytest.mark.parametrize("merge", [
    lambda t, s: merge_upsert(t, s, ["k"]),
    lambda t, s: merge_upsert(t, s, ["k"], null_safe=True),
    lambda t, s: merge_columns(t, s, ["k"], ["v"]),
])
def test_two_source_rows_for_one_target_row_are_an_error(spark, merge):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING")
    new_twice = spark.createDataFrame([(2, "B"), (3, "c"), (3, "C")], "k INT, v STRING")
    assert rows(merge(target, new_twice), "k", "v") == [(1, "a"), (2, "B"), (3, "C"), (3, "c")]
    with pytest.raises(Exception, match="ambiguous merge"):
        merge(target, new_twice.union(spark.createDataFrame([(2, "b2")], "k INT, v STRING"))).collect()


def test_merge_insert_only(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING")
    source = spark.createDataFrame([(2, "B"), (3, "c"), (None, "x")], "k INT, v STRING")
    assert rows(merge_insert_only(target, source, ["k"]), "k", "v") == sorted(
        [(1, "a"), (2, "b"), (3, "c"), (None, "x")], key=repr)


def test_merge_columns_updates_listed_columns_only(spark):
    target = spark.createDataFrame([(1, "a", "keep", None, None)],
                                   "k INT, v STRING, other STRING, created DATE, updated DATE")
    source = spark.createDataFrame([(1, "A", "new"), (2, "b", "x")], "k INT, v STRING, other STRING")
    day = F.lit(dt.date(2021, 1, 1))
    out = merge_columns(target, source, ["k"], ["v"], on_update={"updated": day},
                        on_insert={"created": day, "updated": F.lit(None).cast("date")})
    got = {r["k"]: r for r in out.collect()}
    assert got[1]["v"] == "A" and got[1]["other"] == "keep" and got[1]["updated"] == dt.date(2021, 1, 1)
    assert got[2]["created"] == dt.date(2021, 1, 1) and got[2]["updated"] is None and got[2]["other"] == "x"


def test_update_and_delete_with_nulls(spark):
    df = spark.createDataFrame([(1, 5.0), (12, 0.0), (None, 0.0), (3, None)], "pos INT, pts DOUBLE")
    up = update_where(df, F.col("pos") <= 10, {"pts": 11 - F.col("pos")})
    assert rows(up, "pos", "pts") == rows(spark.createDataFrame(
        [(1, 10.0), (12, 0.0), (None, 0.0), (3, 8.0)], "pos INT, pts DOUBLE"), "pos", "pts")
    kept = delete_where(df, F.col("pos") > 10)
    assert kept.count() == 3
    assert delete_where(kept, F.col("pts") == 0).count() == 2


def test_latest_per_key_equals_sequential_merges(spark):
    b1 = spark.createDataFrame([(1, "a", "d1"), (2, "b", "d1"), (None, "n", "d1")], "k INT, v STRING, file_date STRING")
    b2 = spark.createDataFrame([(2, "B", "d2"), (3, "c", "d2"), (None, "n", "d2")], "k INT, v STRING, file_date STRING")
    b3 = spark.createDataFrame([(1, "A", "d3"), (1, "A2", "d3")], "k INT, v STRING, file_date STRING")
    seq = merge_upsert(merge_upsert(b1, b2, ["k"]), b3, ["k"], repeats=True)
    once = latest_per_key(b1.unionByName(b2).unionByName(b3), ["k"])
    assert rows(seq, "k", "v", "file_date") == rows(once, "k", "v", "file_date")


def test_keep_latest_group_and_dedupe(spark):
    df = spark.createDataFrame([(1, 10, "d1"), (1, 11, "d2"), (1, 11, "d2"), (2, 20, "d1")], "g INT, v INT, file_date STRING")
    assert rows(keep_latest_group(df, ["g"]), "g", "v") == [(1, 11), (1, 11), (2, 20)]
    d = spark.createDataFrame([(1, None, 5), (1, None, 3), (1, 7, 9)], "race INT, driver INT, id INT")
    assert rows(dedupe_by_key(d, ["race", "driver"], [F.col("id").asc()]), "race", "driver", "id") == sorted(
        [(1, None, 3), (1, 7, 9)], key=repr)


def test_ranks_share_and_leave_gaps(spark):
    df = spark.createDataFrame([("s", "a", 10.0), ("s", "b", 10.0), ("s", "c", 5.0), ("t", "d", 1.0)],
                               "season STRING, who STRING, pts DOUBLE")
    r = {x["who"]: x["rank"] for x in rank_in_group(df, ["season"], "pts").collect()}
    assert r == {"a": 1, "b": 1, "c": 3, "d": 1}
    g = {x["who"]: x["rank"] for x in rank_global(df, "pts").collect()}
    assert g["c"] == 3 and g["d"] == 4
    assert top_k_with_ties(df, "pts", 1).count() == 2
