"""Racing jobs that write tables.  Each takes a session and the folder holding
the raw drop tables, builds its own zones under the shared storage root (a
fresh, uniquely named set of databases per run) and returns what it wrote,
read back through the catalog.

Loads that span many drops run as one batch whose result equals loading the
drops one at a time (see :mod:`dropline.plans.racing.catchup`); the final drop
of a job then runs through the same per-drop code a nightly run uses.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropline.functions import utc_midnight
from dropline.operators import history as hist
from dropline.operators.changes import merge_upsert, update_where
from dropline.operators.conform import stamp_lineage
from dropline.plans.racing import analytics
from dropline.plans.racing.catchup import SCORED_COLUMNS, enrich_per_snapshot, with_snapshot_dates
from dropline.plans.racing.marts import RACE_RESULTS_COLUMNS
from dropline.plans.racing.pipeline import STEPS, RacingLake, StopRequested, utc_now
from dropline.plans.racing.specs import DATASETS, FACTS, RACES_PER_FOLDER, SPECS
from dropline.plans.racing.state import (
    fact_batch,
    fact_upsert_state,
    last_drop,
    last_fact_drop,
)
from dropline.sinks.tables import (
    Zone,
    append_rows,
    cut_lineage,
    drop_partitions,
    partition_columns,
    register_external,
    replace_partitions,
    write_partitioned,
    write_snapshot,
)
from dropline.sources.raw import DropTables


def _lake(spark: SparkSession, folder: str, strategy: str = "upsert", races_per_folder: int = 1) -> RacingLake:
    return RacingLake(spark, DropTables(spark, folder), strategy=strategy, races_per_folder=races_per_folder)


def all_drop_dates(src: DropTables) -> list[str]:
    """Every drop date across the eight raw datasets, ascending."""
    df = None
    for n in DATASETS:
        d = src.read(n).select("file_date").distinct()
        df = d if df is None else df.unionByName(d)
    return [r[0] for r in df.distinct().orderBy("file_date").collect()]


def _previous(dates: list[str], d: str) -> str | None:
    earlier = [x for x in dates if x < d]
    return earlier[-1] if earlier else None


# ---- dimension loads ---------------------------------------------------------

def _ingest_dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    lake = _lake(spark, folder)
    lake.load_dimension(name, last_drop(lake.source), utc_now())
    return lake.processed.read(name).select(*SPECS[name].processed_columns)


def ingest_circuits(spark: SparkSession, folder: str) -> DataFrame:
    """Latest circuits snapshot, typed and renamed, replacing the processed table."""
    return _ingest_dimension(spark, folder, "circuits")


def ingest_races(spark: SparkSession, folder: str) -> DataFrame:
    """Latest races snapshot with a combined race timestamp, laid out by season."""
    return _ingest_dimension(spark, folder, "races")


def ingest_constructors(spark: SparkSession, folder: str) -> DataFrame:
    """Latest constructors snapshot, replacing the processed table."""
    return _ingest_dimension(spark, folder, "constructors")


def ingest_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Latest drivers snapshot with one full-name column, replacing the processed table."""
    return _ingest_dimension(spark, folder, "drivers")


# ---- fact loads --------------------------------------------------------------

def _ingest_fact(spark: SparkSession, folder: str, name: str, strategy: str) -> DataFrame:
    """Creates the table from the first drop, then merges every later drop.

    Later drops are merged as one batch that equals merging them in date order.
    """
    lake = _lake(spark, folder, strategy)
    src = lake.source
    first = src.read(name).agg(F.min("file_date")).first()[0]
    d = last_drop(src)
    now = utc_now()
    lake.load_fact(name, first, now)
    lake.load_fact(name, d, now, through=True, after=first)
    return lake.processed.read(name).select(*SPECS[name].processed_columns)


def ingest_results_upsert(spark, folder):
    return _ingest_fact(spark, folder, "results", "upsert")


def ingest_results_replace(spark, folder):
    return _ingest_fact(spark, folder, "results", "replace")


def ingest_pit_stops_upsert(spark, folder):
    return _ingest_fact(spark, folder, "pit_stops", "upsert")


def ingest_pit_stops_replace(spark, folder):
    return _ingest_fact(spark, folder, "pit_stops", "replace")


def ingest_lap_times_upsert(spark, folder):
    return _ingest_fact(spark, folder, "lap_times", "upsert")


def ingest_lap_times_replace(spark, folder):
    return _ingest_fact(spark, folder, "lap_times", "replace")


def ingest_qualifying_upsert(spark, folder):
    return _ingest_fact(spark, folder, "qualifying", "upsert")


def ingest_qualifying_replace(spark, folder):
    return _ingest_fact(spark, folder, "qualifying", "replace")


# ---- whole drops -------------------------------------------------------------

def caught_up_lake(spark: SparkSession, folder: str, marts: bool,
                    tables: tuple[str, ...] = STEPS, races_per_folder: int = 1) -> tuple[RacingLake, str]:
    """A lake holding every drop before the latest results drop, and that drop's date."""
    lake = _lake(spark, folder, races_per_folder=races_per_folder)
    d = last_fact_drop(lake.source)
    prev = _previous(all_drop_dates(lake.source), d)
    if prev is not None:
        lake.catch_up(prev, marts=marts, tables=tables)
    return lake, d


def ingest_drop_all(spark: SparkSession, folder: str) -> DataFrame:
    """Loads all eight datasets of one drop (the latest holding results) after the earlier ones."""
    lake, d = caught_up_lake(spark, folder, marts=False)
    counts = lake.run_drop(d, marts=False)
    return spark.createDataFrame(sorted(counts.items()), "dataset STRING, rows_in_drop BIGINT")


def refresh_after_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly run: loads the latest results drop, then refreshes the four marts for it."""
    lake, d = caught_up_lake(spark, folder, marts=True)
    lake.run_drop(d)
    return lake.row_counts()


def replay_all_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Empties both zones, then replays every drop in date order through loads and marts.

    The replay runs as one batch whose end state equals replaying the drops
    one at a time (each mart refreshed after each drop).
    """
    lake = _lake(spark, folder, races_per_folder=RACES_PER_FOLDER)
    lake.reset()
    dates = all_drop_dates(lake.source)
    lake.catch_up(dates[-1])
    return lake.row_counts()


def replay_drop_by_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Empties both zones and replays every drop strictly one at a time (slow, exact reference)."""
    lake = _lake(spark, folder)
    lake.reset()
    lake.replay(all_drop_dates(lake.source))
    return lake.row_counts()


def resume_after_stop(spark: SparkSession, folder: str, stop_table: str = "driver_standings") -> DataFrame:
    """A replay stopped after one table of a drop, restarted from that drop, equals an
    uninterrupted replay.

    The stop point is the latest drop holding results, after writing
    ``stop_table``.  Drops before it run as one caught-up batch; the stopped
    drop runs step by step, recording each finished step, so the restart
    resumes inside it; later drops follow.
    """
    src = DropTables(spark, folder)
    dates = all_drop_dates(src)
    k = last_fact_drop(src)
    prev = _previous(dates, k)
    later = [x for x in dates if x > k]
    now = utc_now()

    resumed = RacingLake(spark, src, races_per_folder=RACES_PER_FOLDER)
    if prev is not None:
        resumed.catch_up(prev, now)
    try:
        resumed.run_drop(k, now, stop_after=lambda d, step: d == k and step == stop_table)
    except StopRequested:
        pass
    restarted = RacingLake(spark, src, root=resumed.root, name=resumed.name,
                           races_per_folder=RACES_PER_FOLDER)
    restarted.replay([k] + later, now)

    straight = RacingLake(spark, src, races_per_folder=RACES_PER_FOLDER)
    straight.catch_up(dates[-1], now)

    ignore = {"ingestion_date", "create_date", "created_date", "updated_date"}
    rows = []
    for n in STEP_TABLES:
        a, b = restarted.table(n), straight.table(n)
        cols = [c for c in a.columns if c not in ignore]
        if "updated_date" in a.columns:
            a = a.withColumn("__upd", F.col("updated_date").isNotNull())
            b = b.withColumn("__upd", F.col("updated_date").isNotNull())
            cols.append("__upd")
        diff = a.select(*cols).exceptAll(b.select(*cols)).unionAll(b.select(*cols).exceptAll(a.select(*cols)))
        rows.append(diff.select(F.lit(n).alias("table_name")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    names = spark.createDataFrame([(n,) for n in STEP_TABLES], "table_name STRING")
    counts = out.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_differing"))
    return (names.join(counts, "table_name", "left")
            .select("table_name", F.coalesce("rows_differing", F.lit(0)).cast("bigint").alias("rows_differing")))


STEP_TABLES = DATASETS + ("race_results", "driver_standings", "constructor_standings", "calculated_race_results")


def rerun_drop_idempotent(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the latest results drop a second time and counts stored rows that changed."""
    lake, d = caught_up_lake(spark, folder, marts=False, races_per_folder=RACES_PER_FOLDER)
    now = utc_now()
    for n in FACTS:
        lake.load_fact(n, d, now)
    ignore = {"ingestion_date"}
    before = {n: cut_lineage(lake.processed.read(n)) for n in FACTS}
    for n in FACTS:
        lake.load_fact(n, d, utc_now())
    rows = []
    for n in FACTS:
        after = lake.processed.read(n)
        cols = [c for c in after.columns if c not in ignore]
        changed = before[n].select(*cols).exceptAll(after.select(*cols)).count()
        rows.append((n, before[n].count(), after.count(), changed))
    return spark.createDataFrame(rows, "table_name STRING, rows_before BIGINT, rows_after BIGINT, rows_changed BIGINT")


def load_audit_per_race(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per race in the upserted results, lap_times and qualifying tables."""
    src = DropTables(spark, folder)
    d = last_drop(src)
    out = None
    for n in ("results", "lap_times", "qualifying"):
        part = (fact_upsert_state(src, n, d).groupBy("race_id").agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(n).alias("table_name"), "race_id", "row_count"))
        out = part if out is None else out.unionByName(part)
    return out


# ---- raw zone ----------------------------------------------------------------

def raw_tables_in_place(spark: SparkSession, folder: str) -> DataFrame:
    """Registers the eight raw datasets as external tables over their files and counts them."""
    lake = _lake(spark, folder)
    raw = Zone(spark, f"raw_{lake.name}", f"{lake.root}/raw")
    parts = []
    for n in DATASETS:
        register_external(spark, raw.table(n), f"{folder.rstrip('/')}/{n}.parquet", "parquet")
        parts.append(spark.table(raw.table(n)).select(F.lit(n).alias("table_name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


def validate_drop(spark: SparkSession, folder: str, d: str | None = None) -> DataFrame:
    """Per table and column of one drop (default: the first, fullest drop): rows, NULLs,
    missing markers and unparsable values.  Raw rows with a NULL key go to a
    quarantine table tagged with table and drop."""
    src = DropTables(spark, folder)
    if d is None:
        d = src.read("results").agg(F.min("file_date")).first()[0]
    lake = _lake(spark, folder)
    out = None
    quarantine = None
    for n in DATASETS:
        rows = src.read(n).where(F.col("file_date") == d)
        part = analytics.validate_rows(rows, n)
        out = part if out is None else out.unionByName(part)
        keys = [k for k in SPECS[n].raw_keys]
        bad = rows.where(_any_null(keys)).select(F.lit(n).alias("table_name"), F.col("file_date"),
                                                 F.to_json(F.struct(*rows.columns)).alias("row_json"))
        quarantine = bad if quarantine is None else quarantine.unionByName(bad)
    write_snapshot(quarantine, lake.processed.table("quarantine_null_keys"))
    return out


def _any_null(cols):
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
    return cond


def quarantine_orphan_results(spark: SparkSession, folder: str) -> DataFrame:
    """Splits upserted results into those whose race, driver and team exist and rejects.

    Rejects (with the first failing check) go to a quarantine table; accepted
    rows feed the race results mart.
    """
    lake = _lake(spark, folder, races_per_folder=RACES_PER_FOLDER)
    src = lake.source
    d = last_drop(src)
    now = utc_now()
    for n in ("races", "circuits", "drivers", "constructors"):
        lake.load_dimension(n, d, now)
    lake.load_fact("results", d, now, through=True)
    res = lake.processed.read("results")
    ids = {n: lake.processed.read(n).select(f"{k}").distinct().withColumn(f"has_{n}", F.lit(True))
           for n, k in (("races", "race_id"), ("drivers", "driver_id"), ("constructors", "constructor_id"))}
    tagged = (res.join(ids["races"], "race_id", "left").join(ids["drivers"], "driver_id", "left")
              .join(ids["constructors"], "constructor_id", "left"))
    reason = (F.when(F.col("has_races").isNull(), "race").when(F.col("has_drivers").isNull(), "driver")
              .when(F.col("has_constructors").isNull(), "constructor"))
    tagged = cut_lineage(tagged.withColumn("reason", reason))
    write_snapshot(tagged.where(F.col("reason").isNotNull())
                   .select("result_id", "race_id", "driver_id", "constructor_id", "reason"),
                   lake.processed.table("results_quarantine"))
    accepted = tagged.where(F.col("reason").isNull()).select(*res.columns)
    dims = lake._dims_now()
    from dropline.plans.racing.marts import enrich_results
    write_partitioned(enrich_results(accepted, dims["races"], dims["circuits"], dims["drivers"],
                                     dims["constructors"], now),
                      lake.presentation.table("race_results"), "race_year", spread="race_id")
    return lake.processed.read("results_quarantine")


# ---- marts -------------------------------------------------------------------

def race_results_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The latest results drop's enriched results, upserted into presentation race results."""
    lake, d = caught_up_lake(spark, folder, marts=True, tables=_MART_INPUTS + ("race_results",),
                             races_per_folder=RACES_PER_FOLDER)
    now = utc_now()
    lake.run_drop(d, now, marts=False, tables=_MART_INPUTS)
    mart = cut_lineage(lake.mart_of_drop(d, now).select(*RACE_RESULTS_COLUMNS))
    lake.refresh_race_results(d, now)
    return mart


def race_results_full(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds presentation race results from every upserted result, dimensions as of the last drop."""
    lake = _lake(spark, folder, races_per_folder=RACES_PER_FOLDER)
    d = last_drop(lake.source)
    now = utc_now()
    for n in ("races", "circuits", "drivers", "constructors"):
        lake.load_dimension(n, d, now)
    lake.load_fact("results", d, now, through=True)
    write_partitioned(lake.full_race_results(now), lake.presentation.table("race_results"), "race_year", spread="race_id")
    return lake.presentation.read("race_results").select(*RACE_RESULTS_COLUMNS)


_MART_INPUTS = ("circuits", "races", "constructors", "drivers", "results")


def _after_marts_of_latest(spark, folder, mart):
    lake, d = caught_up_lake(spark, folder, marts=True, tables=_MART_INPUTS + ("race_results", mart),
                             races_per_folder=RACES_PER_FOLDER)
    now = utc_now()
    lake.run_drop(d, now, tables=_MART_INPUTS + ("race_results",))
    return lake, d, now


def driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Driver standings of every season the latest results drop touches, replacing those seasons."""
    lake, d, now = _after_marts_of_latest(spark, folder, "driver_standings")
    return lake.refresh_driver_standings(d, now).select(
        "driver_name", "race_year", "driver_nationality", "team", "total_points", "wins", "rank")


def constructor_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Team standings of every season the latest results drop touches, upserted by team and season."""
    lake, d, now = _after_marts_of_latest(spark, folder, "constructor_standings")
    return lake.refresh_constructor_standings(d, now)


def scored_results_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The scored top-ten table after merging every drop's top-ten finishes, one drop at a time in date order.

    Each merge rewrites only the seasons its drop touches.  Names and seasons are those as of the drop, found for
    all drops at once, so the dimensions are read once and not once per drop.
    """
    lake = _lake(spark, folder)
    src = lake.source
    dates = [r[0] for r in src.read("results").select("file_date").distinct().orderBy("file_date").collect()]
    finishes = with_snapshot_dates(fact_batch(src, "results").where("position <= 10"), src)
    named = lake.processed.table("named_finishes")
    write_partitioned(enrich_per_snapshot(finishes, src, with_circuit=False), named, "file_date")
    for d in dates:
        lake.merge_scored(spark.table(named).where(F.col("file_date") == d), utc_now())
    return lake.presentation.read("calculated_race_results").select(*SCORED_COLUMNS)


def scored_results_full(spark: SparkSession, folder: str) -> DataFrame:
    """Every top-ten finish up to the last drop scored, overwriting presentation calculated results."""
    from dropline.plans.racing.queries import scored_as_of
    lake = _lake(spark, folder)
    scored = scored_as_of(lake.source, last_drop(lake.source)).select(
        "race_year", "team_name", "driver_name", "position", "points", "calculated_points")
    write_snapshot(scored, lake.presentation.table("calculated_race_results"))
    return lake.presentation.read("calculated_race_results")


# ---- row-level changes on stored tables ----------------------------------------

RESULT_PROJECTION = ["result_id", "race_id", "driver_id", "position", "points"]


def _stored_results(spark, folder, races_per_folder: int = 1) -> RacingLake:
    lake = _lake(spark, folder, races_per_folder=races_per_folder)
    lake.load_fact("results", last_drop(lake.source), utc_now(), through=True)
    return lake


def update_results_where(spark: SparkSession, folder: str) -> DataFrame:
    """Sets points to 11 minus position where position is at most 10, rewriting only
    the partitions that hold a changed row."""
    lake = _stored_results(spark, folder, RACES_PER_FOLDER)
    table = lake.processed.table("results")
    by = partition_columns(spark, table)[0]
    stored = lake.processed.read("results")
    new_points = (F.lit(11) - F.col("position")).cast("float")
    changed = F.coalesce((F.col("position") <= 10) & ~F.col("points").eqNullSafe(new_points), F.lit(False))
    touched = stored.where(changed).select(by).distinct()
    rows = update_where(stored.join(touched, by, "left_semi"), F.col("position") <= 10,
                        {"points": new_points})
    replace_partitions(cut_lineage(rows), table, by)
    return lake.processed.read("results").select(*RESULT_PROJECTION)


def reload_emptied_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Deletes every row of the races of the first results drop after the historical
    load; their partitions are dropped so no stale files remain."""
    lake = _stored_results(spark, folder)
    src = lake.source
    dates = [r[0] for r in src.read("results").select("file_date").distinct().orderBy("file_date").limit(2).collect()]
    races = src.read("results").where(F.col("file_date") == dates[-1]).select(
        F.col("raceId").cast("bigint").alias("race_id")).distinct()
    drop_partitions(spark, lake.processed.table("results"), "race_id", races)
    return lake.processed.read("results").select(*RESULT_PROJECTION)


DRIVERS_TABLE_DDL = ("driver_id BIGINT, driver_ref STRING, number INT, code STRING, name STRING, dob DATE, "
                     "nationality STRING")


def append_keeps_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Creates a typed drivers table if absent, then appends the first and second snapshots."""
    lake = _lake(spark, folder)
    src = lake.source
    dates = [r[0] for r in src.read("drivers").select("file_date").distinct().orderBy("file_date").limit(2).collect()]
    table = lake.processed.table("drivers_appended")
    for d in dates:
        rows = SPECS["drivers"].convert(src.read("drivers").where(F.col("file_date") == d)).drop("file_date")
        append_rows(spark, rows, table, DRIVERS_TABLE_DDL)
    return lake.processed.read("drivers_appended")


# ---- row history ---------------------------------------------------------------

HISTORY_BUSINESS = ["result_id", "race_id", "driver_id", "position", "points", "file_date"]


def results_history_rows(src: DropTables, d: str) -> DataFrame:
    """History of the upserted results, one version per drop that changed the table.

    Each drop's written rows enter with weight 1 at its version; the row a key
    held before leaves with weight -1 at the same version.  Computed in one
    pass, equal to recording each upsert's before/after difference.
    """
    written = fact_batch(src, "results", d).select(*HISTORY_BUSINESS)
    keys = ["result_id", "race_id"]
    kd = (written.select(*keys, "file_date").distinct()
          .withColumn("next_date", F.lead("file_date").over(Window.partitionBy(*keys).orderBy("file_date"))))
    rows = written.join(kd, [*keys, "file_date"])
    added = rows.select(*HISTORY_BUSINESS, F.col("file_date").alias("vdate"), F.lit(1).alias("_weight"))
    removed = rows.where(F.col("next_date").isNotNull()).select(
        *HISTORY_BUSINESS, F.col("next_date").alias("vdate"), F.lit(-1).alias("_weight"))
    versions = (written.select(F.col("file_date").alias("vdate")).distinct()
                .withColumn("_version", F.dense_rank().over(Window.orderBy("vdate"))))
    return (added.unionByName(removed).join(versions, "vdate")
            .select(*HISTORY_BUSINESS, F.col("_version").cast("int"),
                    utc_midnight("vdate").alias("_changed_at"), F.lit("MERGE").alias("_operation"),
                    F.col("_weight").cast("int")))


def _history_lake(spark, folder) -> tuple[RacingLake, str]:
    lake = _lake(spark, folder)
    table = lake.processed.table("results_history")
    rows = results_history_rows(lake.source, last_drop(lake.source))
    write_partitioned(rows, table, "_version", spread="result_id")
    return lake, table


def append_results_version(lake: RacingLake, d: str, version: int) -> bool:
    """Adds what results drop ``d`` changes as one version to the history, and tells whether it changed anything.

    The state before is read from the history, for the races the drop holds only.
    """
    table = lake.processed.table("results_history")
    batch = cut_lineage(fact_batch(lake.source, "results", d, only_drop=True).select(*HISTORY_BUSINESS))
    if lake.processed.exists("results_history"):
        known = lake.processed.read("results_history").join(batch.select("race_id").distinct(), "race_id", "left_semi")
        before = hist.read_current(known)
    else:
        before = batch.limit(0)
    changes = cut_lineage(hist.record_changes(before, merge_upsert(before, batch, ["result_id", "race_id"]), version,
                                              utc_midnight(F.lit(d)), "MERGE"))
    if changes.isEmpty():
        return False
    if version == 1:
        write_partitioned(changes, table, "_version", spread="result_id")
    else:
        changes.select(*lake.processed.read("results_history").columns).hint("rebalance").write.insertInto(table)
    return True


def record_changes(spark, folder):
    """Row history of the processed results: each drop's load appends a version of added and removed rows."""
    lake = _lake(spark, folder)
    version = 0
    for d in [r[0] for r in lake.source.read("results").select("file_date").distinct().orderBy("file_date").collect()]:
        version += append_results_version(lake, d, version + 1)
    return lake.processed.read("results_history").select(*HISTORY_BUSINESS, "_version", "_changed_at", "_operation", "_weight")


def read_current(spark, folder):
    """Latest state of the results from their row history."""
    lake, table = _history_lake(spark, folder)
    return hist.read_current(spark.table(table))


def as_of_version(spark, folder, version: int = 2):
    """The results as they were at one version of their history."""
    lake, table = _history_lake(spark, folder)
    return hist.as_of_version(spark.table(table), version)


def as_of_timestamp(spark, folder, version_for_time: int = 2):
    """The results as they were at a point in time (the change time of a chosen version)."""
    lake, table = _history_lake(spark, folder)
    h = spark.table(table)
    ts = h.where(F.col("_version") == version_for_time).agg(F.min("_changed_at")).first()[0]
    return hist.as_of_timestamp(h, ts)


def change_history(spark, folder):
    """One line per version: time, operation, rows added and removed."""
    lake, table = _history_lake(spark, folder)
    return hist.change_history(spark.table(table))


def restore_deleted_rows(spark, folder):
    """Deletes the rows of the smallest race (a new version), then restores from the
    version before (another version); the current state equals that earlier version."""
    lake, table = _history_lake(spark, folder)
    h = spark.table(table)
    _, n = hist.version_bounds(h)
    now = utc_now()
    current = hist.read_current(h)
    smallest = current.agg(F.min("race_id")).first()[0]
    deleted = hist.record_delete(current, F.col("race_id") == F.lit(smallest), n + 1, now)
    cols = spark.table(table).columns
    cut_lineage(deleted).select(*cols).write.insertInto(table)
    restored = hist.restore_rows(spark.table(table), n, ["result_id"], n + 2, now)
    cut_lineage(restored).select(*cols).write.insertInto(table)
    return hist.read_current(spark.table(table))


def expire_history(spark, folder, retention_days: int = 7):
    """Folds versions older than the retention into one baseline and rewrites the history."""
    lake, table = _history_lake(spark, folder)
    h = spark.table(table)
    last_at = h.agg(F.max("_changed_at")).first()[0]
    cutoff = last_at - _dt.timedelta(days=retention_days)
    folded = cut_lineage(hist.expire_history(h, cutoff))
    write_partitioned(folded, table, "_version", spread="result_id")
    return hist.change_history(spark.table(table))


def start_history(spark, folder):
    """Adopts the processed circuits table as version 0 of a new history table."""
    lake = _lake(spark, folder)
    now = utc_now()
    lake.load_dimension("circuits", last_drop(lake.source), now)
    plain = lake.processed.read("circuits").drop("data_source", "file_date", "ingestion_date")
    write_snapshot(hist.start_history(plain, F.lit(now)), lake.processed.table("circuits_history"))
    return lake.processed.read("circuits_history").select(
        "circuit_id", "circuit_ref", "name", "location", "country", "latitude", "longitude", "altitude",
        "_version", "_changed_at", "_operation", "_weight")


__all__ = [n for n in dir() if not n.startswith("_")]
