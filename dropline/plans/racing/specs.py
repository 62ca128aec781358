"""The eight motor-racing datasets: raw schemas, landing files and conversions.

Each spec says how one raw dataset becomes its processed table: column names
in snake case, numeric text parsed leniently (the missing marker, blank or
malformed text become NULL), strings kept exactly as given.  Conversions are
column expressions only, so they fuse into the scan's generated code.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropline.functions import combine_date_time, full_name, lenient_date, lenient_int


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    kind: str                       # "snapshot" (dimension) or "fact"
    raw_ddl: str
    landing_file: str
    landing_format: str
    convert: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...] = ()
    partition_by: str | None = None
    processed_columns: tuple[str, ...] = ()
    landing_options: dict = field(default_factory=dict)
    raw_keys: tuple[str, ...] = ()


def _circuits(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("circuitId").cast("bigint").alias("circuit_id"),
        F.col("circuitRef").alias("circuit_ref"),
        "name", "location", "country",
        F.col("lat").cast("double").alias("latitude"),
        F.col("lng").cast("double").alias("longitude"),
        lenient_int("alt").alias("altitude"),
        "file_date",
    )


def _races(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("raceId").cast("bigint").alias("race_id"),
        F.col("year").cast("int").alias("race_year"),
        F.col("round").cast("int").alias("round"),
        F.col("circuitId").cast("bigint").alias("circuit_id"),
        "name",
        combine_date_time("date", "time").alias("race_timestamp"),
        "file_date",
    )


def _constructors(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("constructorId").cast("bigint").alias("constructor_id"),
        F.col("constructorRef").alias("constructor_ref"),
        "name", "nationality", "file_date",
    )


def _drivers(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("driverId").cast("bigint").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        lenient_int("number").alias("number"),
        "code",
        full_name(F.col("name.forename"), F.col("name.surname")).alias("name"),
        lenient_date("dob").alias("dob"),
        "nationality", "file_date",
    )


def _results(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("resultId").cast("bigint").alias("result_id"),
        F.col("raceId").cast("bigint").alias("race_id"),
        F.col("driverId").cast("bigint").alias("driver_id"),
        F.col("constructorId").cast("bigint").alias("constructor_id"),
        F.col("number").cast("int").alias("number"),
        F.col("grid").cast("int").alias("grid"),
        lenient_int("position").alias("position"),
        F.col("positionText").cast("string").alias("position_text"),
        F.col("positionOrder").cast("int").alias("position_order"),
        F.col("points").cast("float").alias("points"),
        F.col("laps").cast("int").alias("laps"),
        F.col("time").alias("time"),
        lenient_int("milliseconds").alias("milliseconds"),
        lenient_int("fastestLap").alias("fastest_lap"),
        F.col("rank").cast("int").alias("rank"),
        F.col("fastestLapTime").alias("fastest_lap_time"),
        F.col("fastestLapSpeed").alias("fastestlap_speed"),
        "file_date",
    )


def _pit_stops(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("raceId").cast("bigint").alias("race_id"),
        F.col("driverId").cast("bigint").alias("driver_id"),
        F.col("stop").cast("string").alias("stop"),
        F.col("lap").cast("int").alias("lap"),
        "time", "duration",
        F.col("milliseconds").cast("int").alias("milliseconds"),
        "file_date",
    )


def _lap_times(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("raceId").cast("bigint").alias("race_id"),
        F.col("driverId").cast("bigint").alias("driver_id"),
        F.col("lap").cast("int").alias("lap"),
        F.col("position").cast("int").alias("position"),
        "time",
        F.col("milliseconds").cast("int").alias("milliseconds"),
        "file_date",
    )


def _qualifying(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("qualifyId").cast("bigint").alias("qualify_id"),
        F.col("raceId").cast("bigint").alias("race_id"),
        F.col("driverId").cast("bigint").alias("driver_id"),
        F.col("constructorId").cast("bigint").alias("constructor_id"),
        F.col("number").cast("int").alias("number"),
        F.col("position").cast("int").alias("position"),
        "q1", "q2", "q3", "file_date",
    )


_LINEAGE = ("data_source", "file_date", "ingestion_date")

SPECS: dict[str, DatasetSpec] = {
    "circuits": DatasetSpec(
        "circuits", "snapshot",
        "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
        "lat DOUBLE, lng DOUBLE, alt STRING, url STRING",
        "circuits.csv", "csv", _circuits, keys=("circuit_id",),
        processed_columns=("circuit_id", "circuit_ref", "name", "location", "country", "latitude",
                           "longitude", "altitude") + _LINEAGE,
        landing_options={"header": "true"}, raw_keys=("circuitId",)),
    "races": DatasetSpec(
        "races", "snapshot",
        "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date STRING, "
        "time STRING, url STRING",
        "races.csv", "csv", _races, keys=("race_id",), partition_by="race_year",
        processed_columns=("race_id", "race_year", "round", "circuit_id", "name", "race_timestamp")
        + _LINEAGE,
        landing_options={"header": "true"}, raw_keys=("raceId",)),
    "constructors": DatasetSpec(
        "constructors", "snapshot",
        "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
        "constructors.json", "json", _constructors, keys=("constructor_id",),
        processed_columns=("constructor_id", "constructor_ref", "name", "nationality") + _LINEAGE,
        raw_keys=("constructorId",)),
    "drivers": DatasetSpec(
        "drivers", "snapshot",
        "driverId BIGINT, driverRef STRING, number STRING, code STRING, "
        "name STRUCT<forename: STRING, surname: STRING>, dob STRING, nationality STRING, url STRING",
        "drivers.json", "json", _drivers, keys=("driver_id",),
        processed_columns=("driver_id", "driver_ref", "number", "code", "name", "dob", "nationality")
        + _LINEAGE,
        raw_keys=("driverId",)),
    "results": DatasetSpec(
        "results", "fact",
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, grid INT, "
        "position STRING, positionText STRING, positionOrder INT, points FLOAT, laps INT, time STRING, "
        "milliseconds STRING, fastestLap STRING, rank INT, fastestLapTime STRING, "
        "fastestLapSpeed STRING, statusId INT",
        "results.json", "json", _results, keys=("result_id", "race_id"), partition_by="race_id",
        processed_columns=("result_id", "race_id", "driver_id", "constructor_id", "number", "grid",
                           "position", "position_text", "position_order", "points", "laps", "time",
                           "milliseconds", "fastest_lap", "rank", "fastest_lap_time",
                           "fastestlap_speed") + _LINEAGE,
        raw_keys=("resultId", "raceId")),
    "pit_stops": DatasetSpec(
        "pit_stops", "fact",
        "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
        "milliseconds INT",
        "pit_stops.json", "json", _pit_stops, keys=("race_id", "driver_id", "stop"),
        partition_by="race_id",
        processed_columns=("race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds")
        + _LINEAGE,
        landing_options={"multiLine": "true"}, raw_keys=("raceId", "driverId", "stop")),
    "lap_times": DatasetSpec(
        "lap_times", "fact",
        "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
        "lap_times", "csv", _lap_times, keys=("race_id", "driver_id", "lap"),
        partition_by="race_id",
        processed_columns=("race_id", "driver_id", "lap", "position", "time", "milliseconds")
        + _LINEAGE,
        raw_keys=("raceId", "driverId", "lap")),
    "qualifying": DatasetSpec(
        "qualifying", "fact",
        "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "position INT, q1 STRING, q2 STRING, q3 STRING",
        "qualifying", "json", _qualifying, keys=("qualify_id", "race_id"),
        partition_by="race_id",
        processed_columns=("qualify_id", "race_id", "driver_id", "constructor_id", "number",
                           "position", "q1", "q2", "q3") + _LINEAGE,
        landing_options={"multiLine": "true"}, raw_keys=("qualifyId", "raceId")),
}

DIMENSIONS = ("circuits", "races", "constructors", "drivers")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")
DATASETS = DIMENSIONS + FACTS

#: Races that share a folder of a fact table where nothing asks for one folder per race.
RACES_PER_FOLDER = 1000


def with_race_block(rows: DataFrame, races: int = RACES_PER_FOLDER) -> DataFrame:
    """Adds ``race_block``, which names the folder that so many neighbouring races share."""
    return rows.withColumn("race_block", F.expr(f"race_id div {int(races)}"))
