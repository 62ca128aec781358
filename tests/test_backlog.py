"""A backlog merged at once: what is merged, what is held back, and what a merge refuses."""

import pytest
from pyspark.sql import functions as F

from dropline.operators.changes import AMBIGUOUS_MERGE, merge_columns
from dropline.plans.racing.backlog import MERGE_DRIVER_BACKLOG_SQL, merge_backlog, merge_driver_backlog
from dropline.session import new_workspace
from dropline.sinks.tables import Zone, write_snapshot
from tests.compare import assert_same, duck

SCHEMA = "id long, name string, file_date string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_contradictions_are_held_back(spark):
    zone = Zone(spark, "backlog_test", new_workspace(spark, "backlog-test"))
    table, held = zone.table("people"), zone.table("held")
    before = [(1, "a", "d0"), (2, "b", "d0"), (2, "b", "d0"), (3, "c", "d0"), (4, None, "d0")]
    write_snapshot(spark.createDataFrame(before, SCHEMA), table)
    backlog = spark.createDataFrame(
        [(2, "B", "d1"), (2, "B", "d2"), (3, "x", "d1"), (3, None, "d2"), (4, None, "d2"), (5, "e", "d1"), (6, "f", "d1"), (6, "F", "d1")],
        SCHEMA)
    assert rows(merge_backlog(backlog, table, held, "id")) == [
        (1, 0, "kept"), (2, 1, "updated"), (3, 2, "held back"), (4, 1, "updated"), (5, 1, "inserted"), (6, 2, "held back")]
    after = [(1, "a", "d0"), (2, "B", "d2"), (2, "B", "d2"), (3, "c", "d0"), (4, None, "d2"), (5, "e", "d1")]
    assert rows(spark.table(table)) == after
    assert rows(spark.table(held)) == [(3, "x", "d1"), (3, None, "d2"), (6, "F", "d1"), (6, "f", "d1")]
    # Merged as it is, the backlog fails and leaves the table alone.
    with pytest.raises(Exception, match=AMBIGUOUS_MERGE):
        write_snapshot(merge_columns(spark.table(table).withColumn("name", F.col("name")).checkpoint(), backlog, ["id"], ["name"]),
                       zone.table("never_written"))
    assert rows(spark.table(table)) == after and not zone.exists("never_written")
    zone.drop()


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_merge_driver_backlog(spark, data_dir, size):
    folder = str(data_dir / size)
    assert_same(merge_driver_backlog(spark, folder), duck(folder), MERGE_DRIVER_BACKLOG_SQL)
