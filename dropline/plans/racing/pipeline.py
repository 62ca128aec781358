"""The racing pipeline: processed and presentation zones kept up to date drop by drop.

``RacingLake`` owns two zones (processed, presentation) and a small progress
table.  Each drop runs as ordered steps: the eight dataset loads, then the
race results mart, both standings and the scored table.  A finished step is
recorded, so a restarted run resumes inside the drop where it stopped.
``catch_up`` brings every table to the state a drop-by-drop replay would
reach, in one pass per table, for backfills and first loads.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.operators.changes import keep_latest_group, null_safe_semi
from dropline.operators.conform import stamp_lineage
from dropline.operators.ranking import refresh_groups
from dropline.plans.racing import catchup
from dropline.plans.racing.marts import (
    RACE_RESULTS_COLUMNS,
    constructor_standings,
    driver_standings,
    enrich_results,
)
from dropline.plans.racing.specs import DATASETS, DIMENSIONS, FACTS, SPECS, with_race_block
from dropline.plans.racing.state import dimension_as_of, fact_batch
from dropline.sinks.tables import (
    Zone,
    cut_lineage,
    replace_partitions,
    restrict_to_partitions,
    upsert_table,
    write_partitioned,
    write_snapshot,
)
from dropline.sources.raw import rows_up_to
from dropline.session import new_workspace

MARTS = ("race_results", "driver_standings", "constructor_standings", "calculated_race_results")
STEPS = DATASETS + MARTS


class StopRequested(RuntimeError):
    """Raised by a stop hook to interrupt a run after a step (used to test resumption)."""


def utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)


class RacingLake:
    """Processed and presentation zones of one pipeline instance.

    ``source`` reads raw datasets (``DropTables`` or ``LandingFolders``);
    ``strategy`` is how fact drops reach their tables: ``"upsert"`` (keyed
    merge) or ``"replace"`` (replace each race the drop holds).  Fact tables have one folder
    per race, which is slow to write and list for very many races; with ``races_per_folder``
    that many neighbouring races share one, named by the column ``race_block``.
    """

    def __init__(self, spark: SparkSession, source, root: str | None = None, label: str = "feed",
                 name: str | None = None, strategy: str = "upsert", races_per_folder: int = 1):
        self.spark = spark
        self.source = source
        self.root = (root or new_workspace(spark, "racing")).rstrip("/")
        self.name = name or uuid.uuid4().hex[:10]
        self.label = label
        self.strategy = strategy
        self.races_per_folder = races_per_folder
        self.processed = Zone(spark, f"processed_{self.name}", f"{self.root}/processed")
        self.presentation = Zone(spark, f"presentation_{self.name}", f"{self.root}/presentation")
        self.control = Zone(spark, f"control_{self.name}", f"{self.root}/control")

    # ---- zones -------------------------------------------------------------

    def reset(self) -> None:
        """Drops the processed and presentation zones and the progress, then recreates them."""
        for z in (self.processed, self.presentation, self.control):
            z.drop()
        self.__init__(self.spark, self.source, self.root, self.label, self.name, self.strategy,
                      self.races_per_folder)

    def table(self, name: str) -> DataFrame:
        zone = self.presentation if name in MARTS else self.processed
        return zone.read(name)

    def exists(self, name: str) -> bool:
        zone = self.presentation if name in MARTS else self.processed
        return zone.exists(name)

    # ---- progress ----------------------------------------------------------

    def _mark(self, file_date: str, step: str) -> None:
        row = self.spark.createDataFrame([(file_date, step, utc_now())], "file_date STRING, step STRING, at TIMESTAMP")
        row.write.mode("append").format("parquet").saveAsTable(self.control.table("progress"))

    def completed(self) -> set[tuple[str, str]]:
        if not self.control.exists("progress"):
            return set()
        return {(r[0], r[1]) for r in self.control.read("progress").select("file_date", "step").collect()}

    def last_completed_drop(self) -> str | None:
        done = self.completed()
        full = {d for d, s in done if s == "*"}
        return max(full) if full else None

    # ---- loads -------------------------------------------------------------

    def rows_in_drop(self, d: str) -> dict[str, int]:
        parts = [self.source.read(n).where(F.col("file_date") == d).select(F.lit(n).alias("dataset"))
                 for n in DATASETS]
        df = parts[0]
        for p in parts[1:]:
            df = df.unionByName(p)
        counts = {r[0]: r[1] for r in df.groupBy("dataset").count().collect()}
        return {n: int(counts.get(n, 0)) for n in DATASETS}

    def load_dimension(self, name: str, d: str, now: _dt.datetime) -> None:
        """Replaces a dimension with its latest snapshot on or before ``d``."""
        spec = SPECS[name]
        df = stamp_lineage(dimension_as_of(self.source, name, d), self.label, now)
        df = df.select(*spec.processed_columns)
        table = self.processed.table(name)
        if spec.partition_by:
            write_partitioned(df, table, spec.partition_by)
        else:
            write_snapshot(df, table)

    def _with_folder(self, rows: DataFrame) -> tuple[DataFrame, str]:
        """Rows with the column that names their folder in a fact table, and that column's name."""
        if self.races_per_folder == 1:
            return rows, "race_id"
        return with_race_block(rows, self.races_per_folder), "race_block"

    def load_fact(self, name: str, d: str, now: _dt.datetime, through: bool = False,
                  after: str | None = None) -> None:
        """Loads fact drop ``d``; with ``through``, every drop up to ``d`` (and after
        ``after``, if given) as one batch, equal to loading them one by one."""
        spec = SPECS[name]
        table = self.processed.table(name)
        if self.strategy == "upsert":
            batch = fact_batch(self.source, name, d, only_drop=not through, after=after)
            batch, by = self._with_folder(stamp_lineage(batch, self.label, now).select(*spec.processed_columns))
            # A driver can have two stops of one number in a drop; the other facts have one row per key.
            upsert_table(batch, table, list(spec.keys), by, repeats=name == "pit_stops")
        else:
            raw = self.source.read(name)
            raw = rows_up_to(raw, d) if through else raw.where(F.col("file_date") == d)
            if after is not None:
                raw = raw.where(F.col("file_date") > after)
            rows = keep_latest_group(spec.convert(raw), ["race_id"], "file_date")
            rows, by = self._with_folder(stamp_lineage(rows, self.label, now).select(*spec.processed_columns))
            if by != "race_id" and self.exists(name):
                rows = cut_lineage(rows)
                neighbours = null_safe_semi(restrict_to_partitions(self.processed.read(name), rows, by), rows, ["race_id"],
                                            "left_anti")
                rows = cut_lineage(neighbours.unionByName(rows))
            replace_partitions(rows, table, by)

    # ---- marts, one drop -----------------------------------------------------

    def _dims_now(self) -> dict[str, DataFrame]:
        keep = {n: [c for c in SPECS[n].processed_columns if c not in ("data_source", "ingestion_date")]
                for n in ("races", "circuits", "drivers", "constructors")}
        return {n: self.processed.read(n).select(*keep[n]).distinct() for n in keep}

    def written_by(self, name: str, d: str) -> DataFrame:
        """Rows drop ``d`` wrote to a fact table: the drop's prepared batch.

        After a load these are exactly the stored rows whose ``file_date`` is
        ``d``; reading them from the raw drop avoids scanning every partition
        of the stored table for a non-partition column.
        """
        if self.strategy == "upsert":
            return fact_batch(self.source, name, d, only_drop=True)
        return SPECS[name].convert(self.source.read(name).where(F.col("file_date") == d))

    def mart_of_drop(self, d: str, now: _dt.datetime) -> DataFrame:
        dims = self._dims_now()
        rows = self.written_by("results", d)
        return enrich_results(rows, dims["races"], dims["circuits"], dims["drivers"], dims["constructors"], now)

    def full_race_results(self, now: _dt.datetime, seasons: DataFrame | None = None) -> DataFrame:
        """Every stored result enriched with the current dimensions, optionally only
        for some seasons (the results scan is then pruned to those seasons' races)."""
        dims = self._dims_now()
        results = self.processed.read("results")
        if seasons is not None:
            races = null_safe_semi(dims["races"], seasons, ["race_year"]).select("race_id")
            races, by = self._with_folder(races)
            results = restrict_to_partitions(results, races, by)
            if by != "race_id":
                results = results.join(races.select("race_id").distinct(), "race_id", "left_semi")
        return enrich_results(results, dims["races"], dims["circuits"], dims["drivers"], dims["constructors"], now)

    def refresh_race_results(self, d: str, now: _dt.datetime) -> None:
        mart = self.mart_of_drop(d, now).select(*RACE_RESULTS_COLUMNS)
        self.upsert_race_results(mart)

    def upsert_race_results(self, rows: DataFrame) -> None:
        """Merges enriched results by race and driver name; namesakes in one race replace together."""
        upsert_table(rows, self.presentation.table("race_results"), ["race_id", "driver_name"], "race_year", repeats=True)

    def _touched_seasons(self, d: str, now: _dt.datetime) -> DataFrame:
        return cut_lineage(self.mart_of_drop(d, now).select("race_year").distinct())

    def _season_rows(self, seasons: DataFrame, now: _dt.datetime) -> DataFrame:
        return refresh_groups(self.full_race_results(now, seasons), seasons, ["race_year"])

    def refresh_driver_standings(self, d: str, now: _dt.datetime, seasons: DataFrame | None = None) -> DataFrame:
        """Recomputes the seasons drop ``d`` touches, or the given ones (``race_year``, lineage cut)."""
        seasons = self._touched_seasons(d, now) if seasons is None else seasons
        rows = cut_lineage(driver_standings(self._season_rows(seasons, now)))
        replace_partitions(rows, self.presentation.table("driver_standings"), "race_year")
        return rows

    def refresh_constructor_standings(self, d: str, now: _dt.datetime, seasons: DataFrame | None = None) -> DataFrame:
        """As :meth:`refresh_driver_standings`, for teams."""
        seasons = self._touched_seasons(d, now) if seasons is None else seasons
        rows = cut_lineage(constructor_standings(self._season_rows(seasons, now)))
        upsert_table(rows, self.presentation.table("constructor_standings"), ["team", "race_year"], "race_year",
                     presorted=True, null_safe=True)
        return rows

    def refresh_scored(self, d: str, now: _dt.datetime) -> None:
        """Merges the drop's top-ten finishes, with names and seasons from the stored dimensions."""
        dims = self._dims_now()
        rows = self.written_by("results", d).where(F.col("position") <= 10)
        self.merge_scored(
            rows.join(dims["drivers"].select("driver_id", F.col("name").alias("driver_name")), "driver_id")
            .join(dims["constructors"].select("constructor_id", F.col("name").alias("team")), "constructor_id")
            .join(dims["races"].select("race_id", "race_year"), "race_id"), now)

    def merge_scored(self, finishes: DataFrame, now: _dt.datetime) -> None:
        """Merges one drop's named top-ten finishes: new keys inserted, matches updated."""
        from dropline.sinks.tables import merge_columns_table
        batch = finishes.select("race_year", F.col("team").alias("team_name"), "driver_id", "driver_name", "race_id", "position",
                                F.col("points").cast("int").alias("points"),
                                (F.lit(11) - F.col("position")).cast("int").alias("calculated_points"))
        ts = F.lit(now).cast("timestamp")
        merge_columns_table(batch, self.presentation.table("calculated_race_results"),
                            ["driver_id", "race_id"], "race_year",
                            update_cols=["position", "points", "calculated_points"],
                            on_update={"updated_date": ts},
                            on_insert={"created_date": ts, "updated_date": F.lit(None).cast("timestamp")},
                            columns=catchup.SCORED_COLUMNS)

    # ---- whole drops -------------------------------------------------------

    def run_drop(self, d: str, now: _dt.datetime | None = None, marts: bool = True,
                 stop_after: Callable[[str, str], bool] | None = None,
                 tables: tuple[str, ...] = STEPS) -> dict[str, int]:
        """Loads drop ``d`` and refreshes the marts, skipping steps already recorded.

        One write time is shared by every step of the drop.  ``tables`` limits
        the run to some tables (dimensions and results are always loaded when
        a mart is asked for).  ``stop_after`` is asked after each step and may
        interrupt the run.
        """
        now = now or utc_now()
        done = self.completed()
        counts = self.rows_in_drop(d)
        wanted = set(tables) | (set(DIMENSIONS) | {"results"} if set(tables) & set(MARTS) else set())
        steps: list[tuple[str, Callable[[], object]]] = []
        for n in DIMENSIONS:
            if n in wanted and (counts[n] or not self.exists(n)):
                steps.append((n, lambda n=n: self.load_dimension(n, d, now)))
        for n in FACTS:
            if n in wanted and counts[n]:
                steps.append((n, lambda n=n: self.load_fact(n, d, now)))
        if marts and counts["results"]:
            refresh = {"race_results": lambda: self.refresh_race_results(d, now),
                       "driver_standings": lambda: self.refresh_driver_standings(d, now),
                       "constructor_standings": lambda: self.refresh_constructor_standings(d, now),
                       "calculated_race_results": lambda: self.refresh_scored(d, now)}
            steps += [(m, refresh[m]) for m in MARTS if m in wanted]
        for step, fn in steps:
            if (d, step) in done:
                continue
            fn()
            self._mark(d, step)
            if stop_after and stop_after(d, step):
                raise StopRequested(f"stopped after {step} of {d}")
        self._mark(d, "*")
        return counts

    def catch_up(self, d: str, now: _dt.datetime | None = None, marts: bool = True,
                 tables: tuple[str, ...] = STEPS) -> None:
        """Writes tables as a drop-by-drop replay up to ``d`` would leave them.

        Every table here derives from the raw drops alone, so the writes are
        independent of each other.  ``tables`` limits the tables written; the
        per-drop rows all marts derive from are computed once and reused.
        """
        now = now or utc_now()
        wanted = set(tables) if marts else set(tables) - set(MARTS)
        writes: list[Callable[[], None]] = []
        for n in DIMENSIONS:
            if n in wanted or wanted & set(MARTS):
                writes.append(lambda n=n: self.load_dimension(n, d, now))
        for n in FACTS:
            if n in wanted or (n == "results" and wanted & set(MARTS)):
                if self.exists(n):
                    self.processed.drop_table(n)
                writes.append(lambda n=n: self.load_fact(n, d, now, through=True))
        if wanted & set(MARTS):
            p = self.presentation
            cu = catchup.CatchUp(self.source, d)
            mart_rows = {
                "race_results": lambda: cu.race_results(now),
                "driver_standings": cu.driver_standings,
                "constructor_standings": cu.constructor_standings,
                "calculated_race_results": lambda: cu.scored(now),
            }
            for m, rows in mart_rows.items():
                if m in wanted:
                    writes.append(lambda m=m, rows=rows: write_partitioned(rows(), p.table(m), "race_year"))
        for write in writes:
            write()
        self._mark(d, "*")

    def replay(self, dates: list[str], now: _dt.datetime | None = None,
               stop_after: Callable[[str, str], bool] | None = None) -> None:
        """Runs drops strictly in date order, each fully before the next, resuming after a stop."""
        last = self.last_completed_drop()
        for d in sorted(dates):
            if last is not None and d <= last:
                continue
            self.run_drop(d, now, stop_after=stop_after)

    def row_counts(self) -> DataFrame:
        parts = []
        for n in STEPS:
            if self.exists(n):
                parts.append(self.table(n).select(F.lit(n).alias("table_name")))
        df = parts[0]
        for p in parts[1:]:
            df = df.unionByName(p)
        return df.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


__all__ = ["RacingLake", "StopRequested", "MARTS", "STEPS", "utc_now"]
