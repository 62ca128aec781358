"""Jobs that need no folder per race store neighbouring races together."""

import pytest

from dropline.plans.racing import streams
from dropline.plans.racing.pipeline import RacingLake, utc_now
from dropline.sources.raw import DropTables

RAW = {
    "circuits": "circuitId long, circuitRef string, name string, location string, country string, lat double, lng double, "
                "alt string, url string",
    "races": "raceId long, year int, round int, circuitId long, name string, date string, time string, url string",
    "constructors": "constructorId long, constructorRef string, name string, nationality string, url string",
    "drivers": "driverId long, driverRef string, number string, code string, "
               "name struct<forename: string, surname: string>, dob string, nationality string, url string",
    "results": "resultId long, raceId long, driverId long, constructorId long, number int, grid int, position string, "
               "positionText string, positionOrder int, points float, laps int, time string, milliseconds string, "
               "fastestLap string, rank int, fastestLapTime string, fastestLapSpeed string, statusId int",
    "pit_stops": "raceId long, driverId long, stop string, lap int, time string, duration string, milliseconds int",
    "lap_times": "raceId long, driverId long, lap int, position int, time string, milliseconds int",
    "qualifying": "qualifyId long, raceId long, driverId long, constructorId long, number int, position int, q1 string, "
                  "q2 string, q3 string",
}


@pytest.fixture(scope="module")
def drops(spark, tmp_path_factory):
    """Twelve races with two results each, the last one in a second drop."""
    first, second = "2021-01-03", "2021-01-10"
    rows = {
        "circuits": [{"circuitId": 1, "location": "Here", "file_date": first}],
        "races": [{"raceId": r, "year": 2020, "round": r, "circuitId": 1, "name": f"Race {r}", "date": "2020-05-01",
                   "time": "12:00:00", "file_date": first} for r in range(1, 13)],
        "constructors": [{"constructorId": 1, "name": "Team", "file_date": first}],
        "drivers": [{"driverId": d, "name": {"forename": "Driver", "surname": str(d)}, "file_date": first} for d in (1, 2)],
        "results": [{"resultId": 2 * r + d, "raceId": r, "driverId": d, "constructorId": 1, "position": str(d), "points": 5.0,
                     "file_date": second if r == 12 else first} for r in range(1, 13) for d in (1, 2)],
        "pit_stops": [{"raceId": r, "driverId": 1, "stop": "1", "file_date": second if r == 12 else first} for r in range(1, 13)],
        "lap_times": [{"raceId": r, "driverId": 1, "lap": 1, "file_date": second if r == 12 else first} for r in range(1, 13)],
    }
    folder = tmp_path_factory.mktemp("drops")
    for name, columns in RAW.items():
        table = spark.createDataFrame(rows.get(name, []), f"{columns}, file_date string")
        table.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture()
def new_zone(spark):
    """Tells which zone of processed tables was made since the test began."""
    def zones():
        return {r[0] for r in spark.sql("SHOW DATABASES LIKE 'processed_*'").collect()}

    before = zones()

    def new():
        zone, = zones() - before
        return zone
    return new


def check_one_folder(spark, table):
    assert spark.table(table).select("race_id").distinct().count() == 12
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 1


@pytest.mark.parametrize("stream, table", [
    (streams.stream_lap_times_dedupe, "lap_times_first_seen"),
    (streams.stream_results_upsert, "results"),
    (streams.stream_driver_standings, "results"),
    (streams.stream_pit_stops_late, "pit_stop_arrivals"),
])
def test_streamed_races_share_folders(spark, drops, new_zone, stream, table):
    stream(spark, drops)
    check_one_folder(spark, f"{new_zone()}.{table}")


def test_replacing_a_race_keeps_its_neighbours(spark, drops):
    lake = RacingLake(spark, DropTables(spark, drops), strategy="replace", races_per_folder=1000)
    for d in ("2021-01-03", "2021-01-10", "2021-01-10"):
        lake.load_fact("results", d, utc_now())
    stored = lake.table("results")
    assert sorted(r[0] for r in stored.select("result_id").collect()) == list(range(3, 27))
    assert stored.select("race_block").distinct().count() == 1
