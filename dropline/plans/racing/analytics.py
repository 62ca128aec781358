"""Further reports over the processed and raw tables.

Aggregations run as partial plus final hash aggregates, so a driver holding
a large share of all laps contributes one partial row per task rather than a
hot shuffle partition.  Joins against dimensions happen after aggregation
wherever the result allows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropline.functions.scalar import MISSING_MARKER
from dropline.functions.scalar import _DECIMAL_TEXT, _INTEGER_TEXT
from dropline.operators.dealing import deal_out
from dropline.operators.ranking import count_if, rank_in_group
from dropline.plans.racing.marts import constructor_standings, driver_standings


def lap_time_stats(lap_times: DataFrame) -> DataFrame:
    return (lap_times.groupBy("race_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("laps"),
                 F.min("milliseconds").alias("best_ms"),
                 F.max("milliseconds").alias("worst_ms"),
                 F.avg("milliseconds").alias("mean_ms")))


def fastest_lap_per_race(lap_times: DataFrame) -> DataFrame:
    """Every lap equal to its race's fastest non-NULL time (ties kept)."""
    best = lap_times.groupBy("race_id").agg(F.min("milliseconds").alias("best"))
    return (lap_times.join(best, "race_id")
            .where(F.col("milliseconds") == F.col("best"))
            .select("race_id", "driver_id", "lap", "milliseconds"))


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    return (pit_stops.where(F.col("driver_id").isNotNull())
            .groupBy("race_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("stops"),
                 F.sum("milliseconds").cast("bigint").alias("total_ms"),
                 F.max("milliseconds").alias("longest_ms")))


def grid_to_finish(results: DataFrame, races: DataFrame) -> DataFrame:
    rows = (results.where((F.col("grid") > 0) & F.col("position").isNotNull() & F.col("driver_id").isNotNull())
            .join(races.select("race_id", "race_year"), "race_id"))
    return (rows.groupBy("driver_id", "race_year")
            .agg(F.count(F.lit(1)).alias("starts"),
                 F.sum(F.col("grid") - F.col("position")).cast("bigint").alias("places_gained")))


def qualifying_vs_result(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    q = qualifying.select("qualify_id", "race_id", "driver_id", "position")
    r = results.select("result_id", "race_id", "driver_id", "position_order")
    return (q.join(r, ["race_id", "driver_id"])
            .select("qualify_id", "result_id", "race_id", "driver_id", "position", "position_order",
                    (F.col("position") - F.col("position_order")).alias("delta")))


def driver_career_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    rows = results.where(F.col("driver_id").isNotNull()).join(races.select("race_id", "race_year"), "race_id")
    return (rows.groupBy("driver_id")
            .agg(F.count(F.lit(1)).alias("starts"),
                 count_if(F.col("position") == 1).cast("bigint").alias("wins"),
                 F.sum("points").cast("double").alias("points"),
                 F.min("race_year").alias("first_season"),
                 F.max("race_year").alias("last_season")))


def season_champions(race_results: DataFrame) -> DataFrame:
    drivers = (driver_standings(race_results).where("rank = 1")
               .select("race_year", F.lit("driver").alias("kind"), F.col("driver_name").alias("name"),
                       "total_points", "wins"))
    teams = (constructor_standings(race_results).where("rank = 1")
             .select("race_year", F.lit("team").alias("kind"), F.col("team").alias("name"),
                     "total_points", "wins"))
    return drivers.unionByName(teams)


def championship_progression(race_results: DataFrame, races: DataFrame) -> DataFrame:
    """Standings after every round of every season.

    Points are summed over the rounds a driver took part in.  Each sum then stands for all rounds of the season
    until the driver's next one, so only the ranking within a round moves a row for every driver and round.
    """
    rr = race_results.join(races.select("race_id", "round"), "race_id").where("race_year is not null and round is not null")
    per_round = (rr.groupBy("race_year", "round", "driver_name")
                 .agg(F.sum("points").cast("double").alias("pts")))
    rounds = (per_round.select("race_year", "round").distinct()
              .groupBy("race_year").agg(F.array_sort(F.collect_list("round")).alias("rounds")))
    own = Window.partitionBy("race_year", "driver_name").orderBy("round")
    sums = per_round.select(
        "race_year", "driver_name", "round", F.lead("round").over(own).alias("next_round"),
        F.sum("pts").over(own.rowsBetween(Window.unboundedPreceding, 0)).alias("points_to_date"))
    start = F.array_position("rounds", F.col("round"))
    end = F.coalesce(F.array_position("rounds", F.col("next_round")), F.size("rounds") + 1)
    cum = sums.join(rounds, "race_year").select(
        "race_year", "driver_name", "points_to_date",
        F.explode(F.slice("rounds", start.cast("int"), (end - start).cast("int"))).alias("round"))
    ranked = rank_in_group(cum, ["race_year", "round"], "points_to_date", "rank_to_date")
    return ranked.select("race_year", "round", "driver_name", "points_to_date", "rank_to_date")


def wins_by_circuit(race_results: DataFrame) -> DataFrame:
    return (race_results.where(F.col("position") == 1)
            .groupBy("circuit_location", "team").agg(F.count(F.lit(1)).alias("wins")))


def hot_driver_laps(lap_times: DataFrame, drivers: DataFrame) -> DataFrame:
    """Laps per driver, aggregated before the join so a hot driver never skews it."""
    laps = lap_times.groupBy("driver_id").agg(F.count(F.lit(1)).alias("laps"))
    return laps.join(drivers.select("driver_id", "name"), "driver_id").select("driver_id", "name", "laps")


def approx_distinct_drivers_per_season(lap_times_raw: DataFrame, races_raw: DataFrame,
                                       lg_config_k: int = 14) -> DataFrame:
    """Distinct drivers per season from mergeable sketches.

    One HyperLogLog sketch per race is built with partial aggregation, joined
    to the race's season, and sketches are unioned per season, so the join
    and the final shuffle carry one row per race.  With ``lg_config_k = 14``
    the standard error is about 0.8%.
    """
    per_race = (lap_times_raw.where(F.col("driverId").isNotNull())
                .groupBy("raceId").agg(F.hll_sketch_agg("driverId", lg_config_k).alias("sk")))
    years = races_raw.select("raceId", F.col("year").alias("race_year")).distinct()
    return (per_race.join(years, "raceId").groupBy("race_year")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sk", True)).cast("bigint").alias("drivers")))


def approx_lap_quantiles_per_circuit(lap_times_raw: DataFrame, races_raw: DataFrame,
                                     accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile lap time per circuit (rank error about 1/accuracy).

    Laps are dealt out by race before repeated rows are dropped, so no task holds all different rows of a large file.
    """
    race_circuit = races_raw.groupBy("raceId").agg(F.max_by("circuitId", "file_date").alias("circuit_id"))
    laps = deal_out(lap_times_raw, "raceId").distinct().select("raceId", "milliseconds")
    q = (laps.join(race_circuit, "raceId").groupBy("circuit_id")
         .agg(F.percentile_approx("milliseconds", [0.5, 0.9], accuracy).alias("q")))
    return q.select("circuit_id", F.col("q")[0].cast("int").alias("p50_ms"),
                    F.col("q")[1].cast("int").alias("p90_ms"))


# Key columns of each raw table for the duplicate report.
DUPLICATE_KEYS = {
    "results": ["resultId"],
    "qualifying": ["qualifyId"],
    "lap_times": ["raceId", "driverId", "lap"],
    "pit_stops": ["raceId", "driverId", "stop"],
    "drivers": ["driverId"],
    "constructors": ["constructorId"],
}


def duplicate_report_one(raw: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Rows, extra exact copies and keys held by several distinct rows, per drop.

    The table is shuffled once: where the rows of a key meet, so do their copies.
    """
    key_ok = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    distinct = deal_out(raw, "file_date", *keys).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct.groupBy("file_date", *keys).agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("different"))
    return (per_key.groupBy("file_date")
            .agg(F.sum("copies").alias("rows"), F.sum(F.col("copies") - F.col("different")).alias("extra_copies"),
                 F.count_if((F.col("different") > 1) & key_ok).alias("repeated_keys"))
            .select(F.lit(table_name).alias("table_name"), "file_date", "rows", "extra_copies", "repeated_keys"))


# Columns compared between snapshots, per dimension: raw id column, then attributes.
DIMENSION_ATTRIBUTES = {
    "constructors": ("constructorId", ["constructorRef", "name", "nationality"]),
    "circuits": ("circuitId", ["circuitRef", "name", "location", "country", "lat", "lng", "alt"]),
    "drivers": ("driverId", ["driverRef", "number", "code", "forename", "surname", "dob", "nationality"]),
}


def dimension_changes_one(raw: DataFrame, table_name: str) -> DataFrame:
    """Attributes of ids present in two consecutive snapshots whose value changed."""
    id_col, attrs = DIMENSION_ATTRIBUTES[table_name]
    if table_name == "drivers":
        raw = raw.withColumns({"forename": F.col("name.forename"), "surname": F.col("name.surname")})
    snap = raw.select(F.col(id_col).cast("bigint").alias("id"), "file_date",
                      *[F.col(a).cast("string").alias(a) for a in attrs]).distinct()
    dates = snap.select("file_date").distinct()
    prev = dates.withColumn("prev_date", F.lag("file_date").over(Window.orderBy("file_date")))
    long = snap.unpivot(["id", "file_date"], attrs, "column_name", "value")
    cur = long.join(prev.where(F.col("prev_date").isNotNull()), "file_date")
    old = long.select("id", F.col("file_date").alias("prev_date"), "column_name",
                      F.col("value").alias("old_value"))
    both = cur.join(old, ["id", "prev_date", "column_name"])
    return (both.where(~F.col("value").eqNullSafe(F.col("old_value")))
            .select(F.lit(table_name).alias("table_name"), "id", "column_name", "file_date",
                    "old_value", F.col("value").alias("new_value")))


RESULT_RAW_COLUMNS = ["raceId", "driverId", "constructorId", "number", "grid", "position", "positionText",
                      "positionOrder", "points", "laps", "time", "milliseconds", "fastestLap", "rank",
                      "fastestLapTime", "fastestLapSpeed", "statusId"]


def late_corrections(results_raw: DataFrame, races_raw: DataFrame) -> DataFrame:
    """Result rows re-sent in a later drop with changed values, against the previous drop."""
    r = results_raw.distinct()
    dates = r.select("resultId", "file_date").distinct()
    w = Window.partitionBy("resultId").orderBy("file_date")
    dates = dates.select("resultId", "file_date", F.lag("file_date").over(w).alias("prev_date"),
                         F.min("file_date").over(Window.partitionBy("resultId")).alias("first_file_date"))
    cur = r.join(dates.where(F.col("prev_date").isNotNull()), ["resultId", "file_date"])
    old = r.select("resultId", F.col("file_date").alias("prev_date"),
                   *[F.col(c).alias(f"old_{c}") for c in RESULT_RAW_COLUMNS])
    both = cur.join(old, ["resultId", "prev_date"])
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"old_{c}")), F.lit(c)) for c in RESULT_RAW_COLUMNS]))
    per = (both.select("resultId", "file_date", "raceId", "first_file_date", changed.alias("changed"))
           .groupBy("resultId", "file_date", "raceId", "first_file_date")
           .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("changed")))).alias("changed_columns"))
           .where(F.size("changed_columns") > 0))
    years = races_raw.select("raceId", F.col("year").alias("race_year")).distinct()
    return (per.join(years, "raceId", "left")
            .select("resultId", "file_date", F.col("race_year").cast("int"), "first_file_date",
                    "changed_columns"))


# Raw columns checked by drop validation: (column, processed kind), where kind is
# "int", "double", "date", "time" or "string" (strings never fail to parse).
VALIDATION_COLUMNS = {
    "circuits": [("circuitId", "int"), ("circuitRef", "string"), ("name", "string"), ("location", "string"),
                 ("country", "string"), ("lat", "double"), ("lng", "double"), ("alt", "int")],
    "races": [("raceId", "int"), ("year", "int"), ("round", "int"), ("circuitId", "int"), ("name", "string"),
              ("date", "date"), ("time", "time")],
    "constructors": [("constructorId", "int"), ("constructorRef", "string"), ("name", "string"),
                     ("nationality", "string")],
    "drivers": [("driverId", "int"), ("driverRef", "string"), ("number", "int"), ("code", "string"),
                ("forename", "string"), ("surname", "string"), ("dob", "date"), ("nationality", "string")],
    "results": [("resultId", "int"), ("raceId", "int"), ("driverId", "int"), ("constructorId", "int"),
                ("number", "int"), ("grid", "int"), ("position", "int"), ("positionText", "string"),
                ("positionOrder", "int"), ("points", "double"), ("laps", "int"), ("time", "string"),
                ("milliseconds", "int"), ("fastestLap", "int"), ("rank", "int"), ("fastestLapTime", "string"),
                ("fastestLapSpeed", "string")],
    "pit_stops": [("raceId", "int"), ("driverId", "int"), ("stop", "string"), ("lap", "int"),
                  ("time", "string"), ("duration", "string"), ("milliseconds", "int")],
    "lap_times": [("raceId", "int"), ("driverId", "int"), ("lap", "int"), ("position", "int"),
                  ("time", "string"), ("milliseconds", "int")],
    "qualifying": [("qualifyId", "int"), ("raceId", "int"), ("driverId", "int"), ("constructorId", "int"),
                   ("number", "int"), ("position", "int"), ("q1", "string"), ("q2", "string"),
                   ("q3", "string")],
}


def _unparsable(name: str, kind: str, stored_as: str) -> Column | None:
    """Whether a value, not NULL, fails to convert to its processed type; None if no value of the column can fail."""
    value = F.col(name)
    if kind == "string" or kind == "int" and stored_as in ("tinyint", "smallint", "int"):
        return None
    if kind == "int":
        # A failed cast costs an exception inside, which is slow where many values fail.
        parses = value.between(-2**31, 2**31 - 1) if stored_as == "bigint" else (
            value.cast("string").rlike(_INTEGER_TEXT) & F.trim(value.cast("string")).try_cast("int").isNotNull())
    elif kind == "double":
        parses = ~F.isnan(value) & (F.abs(value) != float("inf")) if stored_as in ("float", "double") else (
            value.cast("string").rlike(_DECIMAL_TEXT))
    elif kind == "date":
        parses = F.call_function("try_to_date", value.cast("string"), F.lit("yyyy-MM-dd")).isNotNull()
    else:
        parses = F.try_to_timestamp(F.concat(F.lit("2000-01-01 "), value), F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return value.isNotNull() & ~parses


def validate_rows(raw: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULLs, missing markers and values the processed type rejects."""
    if table_name == "drivers":
        raw = raw.withColumns({"forename": F.col("name.forename"), "surname": F.col("name.surname")})
    aggs, stacked = [F.count(F.lit(1)).alias("rows")], []
    cols, types = VALIDATION_COLUMNS[table_name], dict(raw.dtypes)
    # Only what a column's stored type leaves open is counted: one large aggregation over everything is slow.
    for name, kind in cols:
        marker = F.col(name) == F.lit(MISSING_MARKER) if types[name] == "string" else None
        wrong = _unparsable(name, kind, types[name])
        if wrong is not None and marker is not None:
            wrong = wrong & ~marker
        aggs.append(F.count(name).alias(f"{name}__v"))
        aggs += [count_if(c).alias(f"{name}__{end}") for end, c in (("m", marker), ("u", wrong)) if c is not None]
        stacked.append(f"'{name}', rows - `{name}__v`, " + ("0L" if marker is None else f"`{name}__m`") + ", "
                       + ("0L" if wrong is None else f"`{name}__u`"))
    wide = raw.agg(*aggs).where("rows > 0")
    long = wide.selectExpr("rows", f"stack({len(cols)}, {', '.join(stacked)}) as (column_name, null_values, marker_values, unparsable)")
    return long.select(F.lit(table_name).alias("table_name"), "column_name", "rows",
                       F.col("null_values").cast("bigint"), F.col("marker_values").cast("bigint"),
                       F.col("unparsable").cast("bigint"))
