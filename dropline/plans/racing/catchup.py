"""Closed forms of replaying many drops, computed in one pass.

Replaying drops one at a time refreshes each mart with the dimensions as of
that drop.  The end state depends only on which drop last wrote each row, so
it can be computed directly: every drop's rows are joined to the dimension
snapshot current at that drop (an equi-join on the snapshot date), and each
mart keeps what its per-drop refresh would have left behind.  These
functions return the end state of each presentation table after drops up to
``d`` (:class:`CatchUp`); :class:`dropline.plans.racing.pipeline.RacingLake`
writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropline.functions import audit_timestamp, position_score
from dropline.operators.changes import keep_latest_group, latest_per_key
from dropline.operators.ranking import count_if, rank_in_group
from dropline.plans.racing.marts import RACE_RESULTS_COLUMNS
from dropline.plans.racing.specs import SPECS
from dropline.plans.racing.state import fact_batch, snapshot_for_each_drop

_DIMS = ("races", "circuits", "drivers", "constructors")


def _snap_col(name: str) -> str:
    return f"snap_{name}"


def dimension_snapshots(src, name: str) -> DataFrame:
    """Every snapshot of a dimension, converted, repeats once, keyed by its snapshot date."""
    df = SPECS[name].convert(src.read(name)).distinct()
    return df.withColumnRenamed("file_date", _snap_col(name))


def with_snapshot_dates(df: DataFrame, src, date_col: str = "file_date") -> DataFrame:
    """Adds, per dimension, the snapshot date current at each row's drop."""
    drops = df.select(F.col(date_col).alias("file_date")).distinct()
    out = df
    for name in _DIMS:
        snaps = src.read(name).select("file_date").distinct()
        m = snapshot_for_each_drop(drops, snaps).withColumnRenamed("snapshot_date", _snap_col(name))
        out = out.join(m.withColumnRenamed("file_date", date_col), date_col, "left")
    return out


def enrich_per_snapshot(results: DataFrame, src, with_circuit: bool = True) -> DataFrame:
    """Results joined to race, circuit, driver and team as of each row's own drop.

    ``results`` carries the ``snap_*`` columns of :func:`with_snapshot_dates`.
    Without ``with_circuit`` the circuit is not joined, so results of races
    with an unknown circuit stay.
    """
    ra = dimension_snapshots(src, "races").select(
        "race_id", "race_year", F.col("name").alias("race_name"), F.col("race_timestamp").alias("race_date"),
        F.col("circuit_id").alias("_circuit_id"), _snap_col("races"))
    ci = dimension_snapshots(src, "circuits").select(
        F.col("circuit_id").alias("_circuit_id"), F.col("location").alias("circuit_location"), _snap_col("circuits"))
    dr = dimension_snapshots(src, "drivers").select(
        "driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"), _snap_col("drivers"))
    co = dimension_snapshots(src, "constructors").select(
        "constructor_id", F.col("name").alias("team"), _snap_col("constructors"))
    out = results.join(ra, ["race_id", _snap_col("races")])
    if with_circuit:
        out = out.join(ci, ["_circuit_id", _snap_col("circuits")])
    return (out.join(dr, ["driver_id", _snap_col("drivers")])
               .join(co, ["constructor_id", _snap_col("constructors")]))


SCORED_COLUMNS = ("race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
                  "calculated_points", "created_date", "updated_date")


class CatchUp:
    """End states of all four marts after drops up to ``d``, sharing one pass over the drops.

    The rows each drop wrote, tagged with the snapshot dates current at their
    drop, are materialised once (a reliable checkpoint) and every mart is
    derived from them.
    """

    def __init__(self, src, d: str):
        self.src = src
        self.d = d
        written = fact_batch(src, "results", d)
        self.written = with_snapshot_dates(written, src).checkpoint(eager=True)

    def _marts(self) -> DataFrame:
        if not hasattr(self, "_mart_rows"):
            self._mart_rows = enrich_per_snapshot(self.written, self.src).checkpoint(eager=True)
        return self._mart_rows

    def race_results(self, now):
        rows = self._marts().select(
            *[c for c in RACE_RESULTS_COLUMNS if c not in ("race_time", "create_date")],
            F.col("time").alias("race_time"))
        kept = latest_per_key(rows, ["race_id", "driver_name"], "file_date")
        return kept.select(*[c for c in RACE_RESULTS_COLUMNS if c != "create_date"],
                           audit_timestamp(now).alias("create_date"))

    def _refresh_points(self) -> DataFrame:
        snaps = [_snap_col(n) for n in _DIMS]
        touched = self._marts().select("race_year", "file_date", *snaps).distinct()
        return touched.groupBy("race_year", *snaps).agg(F.max("file_date").alias("refresh_date"))

    def _as_of_refresh(self, points: DataFrame) -> DataFrame:
        base = self.written.drop(*[_snap_col(n) for n in _DIMS])
        years = self.src.read("races").select(F.col("raceId").cast("bigint").alias("race_id"),
                                              F.col("year").cast("int").alias("race_year")).distinct()
        pts = points.select(F.col("race_year").alias("__year"), "refresh_date")
        with_year = base.join(years, "race_id")
        rows = (with_year.join(pts, with_year["race_year"].eqNullSafe(pts["__year"])).drop("__year")
                .where(F.col("file_date") <= F.col("refresh_date")))
        state = keep_latest_group(rows, ["result_id", "race_id", "refresh_date"], "file_date").drop("race_year")
        return enrich_per_snapshot(with_snapshot_dates(state, self.src, "refresh_date"), self.src)

    def driver_standings(self) -> DataFrame:
        last = self._refresh_points().groupBy("race_year").agg(F.max("refresh_date").alias("refresh_date"))
        rr = self._as_of_refresh(last)
        agg = (rr.groupBy("driver_name", "race_year", "driver_nationality", "team")
                 .agg(F.sum("points").cast("double").alias("total_points"),
                      count_if(F.col("position") == 1).cast("bigint").alias("wins")))
        return rank_in_group(agg, ["race_year"], "total_points", "rank")

    def constructor_standings(self) -> DataFrame:
        points = self._refresh_points().select("race_year", "refresh_date").distinct()
        rr = self._as_of_refresh(points)
        agg = (rr.groupBy("race_year", "refresh_date", "team")
                 .agg(F.sum("points").cast("double").alias("total_points"),
                      count_if(F.col("position") == 1).cast("bigint").alias("wins")))
        ranked = rank_in_group(agg, ["race_year", "refresh_date"], "total_points", "rank")
        w = Window.partitionBy("race_year", "team")
        return (ranked.withColumn("__last", F.max("refresh_date").over(w))
                      .where(F.col("refresh_date") == F.col("__last"))
                      .select("race_year", "team", "total_points", "wins", "rank"))

    def scored(self, now) -> DataFrame:
        rows = enrich_per_snapshot(self.written.where(F.col("position") <= 10), self.src, with_circuit=False)
        w = Window.partitionBy("driver_id", "race_id")
        marked = rows.select("driver_id", "race_id", "race_year", F.col("team").alias("team_name"), "driver_name",
                             "position", "points", "file_date", F.min("file_date").over(w).alias("__first"),
                             F.max("file_date").over(w).alias("__last"), F.count(F.lit(1)).over(w).alias("__n"))
        firsts = marked.where(F.col("file_date") == F.col("__first")).select(
            "driver_id", "race_id", "race_year", "team_name", "driver_name", "__n")
        lasts = marked.where(F.col("file_date") == F.col("__last")).select(
            "driver_id", "race_id", "position", "points")
        ts = audit_timestamp(now)
        return (firsts.join(lasts, ["driver_id", "race_id"])
                      .select("race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
                              F.col("points").cast("int").alias("points"),
                              position_score("position", 10).alias("calculated_points"),
                              ts.alias("created_date"),
                              F.when(F.col("__n") > 1, ts).cast("timestamp").alias("updated_date")))
