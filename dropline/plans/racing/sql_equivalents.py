"""Plain SQL statements of what the racing queries return.

Written for DuckDB over the raw drop tables registered as views under their
dataset names (circuits, races, constructors, drivers, results, pit_stops,
lap_times, qualifying).  The test suite runs each one and compares it with
the Spark query of the same name.  They restate the semantics independently
of the Spark code: latest snapshot on or before the last drop, per-drop
deduplication, latest drop per key for upserted facts.
"""

from __future__ import annotations

_TABLES = ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying")

# Latest drop date across every raw dataset.
LAST_DROP_CTE = ("last_drop AS (SELECT max(file_date) AS d FROM ("
                 + " UNION ALL ".join(f"SELECT file_date FROM {t}" for t in _TABLES) + "))")


def _int(x: str) -> str:
    """Lenient integer parse of text: NULL for the marker, blank or malformed text."""
    return (f"CASE WHEN regexp_full_match(CAST({x} AS VARCHAR), '\\s*[+-]?[0-9]+\\s*') "
            f"THEN TRY_CAST(trim(CAST({x} AS VARCHAR)) AS INTEGER) END")


def _snapshot(table: str) -> str:
    return (f"file_date = (SELECT max(file_date) FROM {table} "
            f"WHERE file_date <= (SELECT d FROM last_drop))")


# Processed dimensions as of the last drop, exact repeats counted once.
CIRCUITS_CTE = f"""circuits_d AS (SELECT DISTINCT CAST(circuitId AS BIGINT) AS circuit_id, circuitRef AS circuit_ref,
    name, location, country, CAST(lat AS DOUBLE) AS latitude, CAST(lng AS DOUBLE) AS longitude,
    {_int('alt')} AS altitude, file_date FROM circuits WHERE {_snapshot('circuits')})"""

RACES_CTE = f"""races_d AS (SELECT DISTINCT CAST(raceId AS BIGINT) AS race_id, CAST(year AS INTEGER) AS race_year,
    CAST(round AS INTEGER) AS round, CAST(circuitId AS BIGINT) AS circuit_id, name,
    try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS race_timestamp, file_date
    FROM races WHERE {_snapshot('races')})"""

CONSTRUCTORS_CTE = f"""constructors_d AS (SELECT DISTINCT CAST(constructorId AS BIGINT) AS constructor_id,
    constructorRef AS constructor_ref, name, nationality, file_date
    FROM constructors WHERE {_snapshot('constructors')})"""

DRIVERS_ROWS_CTE = f"""drivers_rows AS (SELECT CAST(driverId AS BIGINT) AS driver_id, driverRef AS driver_ref,
    {_int('number')} AS number, code,
    struct_extract(name, 'forename') || ' ' || struct_extract(name, 'surname') AS name,
    CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) AS dob, nationality, file_date
    FROM drivers WHERE {_snapshot('drivers')})"""

DRIVERS_CTE = DRIVERS_ROWS_CTE + ",\ndrivers_d AS (SELECT DISTINCT * FROM drivers_rows)"

DIMENSIONS_CTES = ",\n".join([CIRCUITS_CTE, RACES_CTE, CONSTRUCTORS_CTE, DRIVERS_CTE])

# Results after upsert loads of every drop up to the last one: per drop one row per
# race and driver (lowest result id), then per (result_id, race_id) the latest drop.
RESULTS_STATE_CTES = f"""res_conv AS (SELECT CAST(resultId AS BIGINT) AS result_id, CAST(raceId AS BIGINT) AS race_id,
    CAST(driverId AS BIGINT) AS driver_id, CAST(constructorId AS BIGINT) AS constructor_id,
    number, grid, {_int('position')} AS position, positionText AS position_text,
    positionOrder AS position_order, points, laps, time, {_int('milliseconds')} AS milliseconds,
    {_int('fastestLap')} AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
    fastestLapSpeed AS fastestlap_speed, file_date
    FROM results WHERE file_date <= (SELECT d FROM last_drop)),
res_dedup AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
    PARTITION BY file_date, race_id, driver_id ORDER BY result_id) AS rn FROM res_conv) WHERE rn = 1),
res_state AS (SELECT * EXCLUDE (mx) FROM (SELECT *, max(file_date) OVER (PARTITION BY result_id, race_id) AS mx
    FROM res_dedup) WHERE file_date = mx)"""


def _fact_state(alias: str, table: str, cols: str, keys: list[str]) -> str:
    part = ", ".join(keys)
    nulls = " OR ".join(f"{k} IS NULL" for k in keys)
    return (f"{alias}_conv AS (SELECT DISTINCT {cols}, file_date FROM {table} "
            f"WHERE file_date <= (SELECT d FROM last_drop)),\n"
            f"{alias}_state AS (SELECT * EXCLUDE (mx) FROM (SELECT *, max(file_date) OVER (PARTITION BY {part}) AS mx "
            f"FROM {alias}_conv) WHERE file_date = mx OR {nulls})")


# One row per race, driver and lap: of the latest drop's rows the one with the lowest time.
LAP_TIMES_STATE_CTES = """lt_state AS (SELECT CAST(raceId AS BIGINT) AS race_id, CAST(driverId AS BIGINT) AS driver_id,
    lap, position, time, milliseconds, file_date FROM lap_times WHERE file_date <= (SELECT d FROM last_drop)
    QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap
        ORDER BY file_date DESC, milliseconds NULLS LAST, position NULLS FIRST, time NULLS FIRST) = 1)"""

PIT_STOPS_STATE_CTES = _fact_state(
    "ps", "pit_stops",
    "CAST(raceId AS BIGINT) AS race_id, CAST(driverId AS BIGINT) AS driver_id, stop, lap, time, duration, milliseconds",
    ["race_id", "driver_id", "stop"])

QUALIFYING_STATE_CTES = _fact_state(
    "qu", "qualifying",
    "CAST(qualifyId AS BIGINT) AS qualify_id, CAST(raceId AS BIGINT) AS race_id, CAST(driverId AS BIGINT) AS driver_id, "
    "CAST(constructorId AS BIGINT) AS constructor_id, number, position, q1, q2, q3",
    ["qualify_id", "race_id"])

# Enriched race results over every upserted result, dimensions as of the last drop.
RACE_RESULTS_FULL_CTES = f"""{RESULTS_STATE_CTES},
{DIMENSIONS_CTES},
rr AS (SELECT r.race_id, ra.race_year, ra.name AS race_name, ra.race_timestamp AS race_date,
    ci.location AS circuit_location, dr.name AS driver_name, dr.number AS driver_number,
    dr.nationality AS driver_nationality, co.name AS team, r.grid, r.fastest_lap, r.time AS race_time,
    r.points, r.position, r.file_date
    FROM res_state r JOIN races_d ra ON r.race_id = ra.race_id
    JOIN circuits_d ci ON ra.circuit_id = ci.circuit_id
    JOIN drivers_d dr ON r.driver_id = dr.driver_id
    JOIN constructors_d co ON r.constructor_id = co.constructor_id)"""

# Top-ten finishes (positions 1 to 10) scored 11 minus position.
SCORED_CTES = f"""{RESULTS_STATE_CTES},
{DIMENSIONS_CTES},
scored AS (SELECT ra.race_year, co.name AS team_name, dr.name AS driver_name, r.position, r.points,
    CAST(11 - r.position AS INTEGER) AS calculated_points
    FROM res_state r JOIN drivers_d dr ON r.driver_id = dr.driver_id
    JOIN constructors_d co ON r.constructor_id = co.constructor_id
    JOIN races_d ra ON r.race_id = ra.race_id
    WHERE r.position BETWEEN 1 AND 10)"""


def _w(*ctes: str) -> str:
    return "WITH " + ",\n".join((LAST_DROP_CTE,) + ctes) + "\n"


# The latest drop that carried results: the drop the standings refresh runs for.
LAST_RESULTS_DROP_CTE = "last_drop AS (SELECT max(file_date) AS d FROM results)"


def _w_results_drop(*ctes: str) -> str:
    return "WITH " + ",\n".join((LAST_RESULTS_DROP_CTE,) + ctes) + "\n"


RACES_FILTERED_SQL = _w(RACES_CTE.replace("SELECT DISTINCT", "SELECT")) + """
SELECT race_id, race_year, round, circuit_id, name, race_timestamp FROM races_d
WHERE race_year = 2019 AND round <= 5"""

DRIVER_POINTS_BY_YEAR_SQL = _w(RACE_RESULTS_FULL_CTES) + """,
agg AS (SELECT driver_name, race_year, CAST(sum(points) AS DOUBLE) AS total_points,
    count(DISTINCT race_name) AS number_of_races FROM rr WHERE race_year IN (2019, 2020) GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC) AS INTEGER) AS rank FROM agg"""

DRIVERS_PER_NATIONALITY_SQL = _w(DRIVERS_ROWS_CTE) + """
SELECT nationality, count(*) AS total FROM drivers_rows GROUP BY nationality HAVING count(*) >= 50
ORDER BY total DESC"""

YOUNGEST_DRIVER_DOB_SQL = _w(DRIVERS_ROWS_CTE) + """
SELECT max(dob) AS max_dob, count(*) AS row_count FROM drivers_rows"""

RANK_DRIVERS_BY_AGE_SQL = _w(DRIVERS_ROWS_CTE) + """
SELECT driver_id, name, nationality, dob,
    CAST(rank() OVER (PARTITION BY nationality ORDER BY dob ASC NULLS FIRST) AS INTEGER) AS age_rank
FROM drivers_rows"""

SEASON_TEAM_POINTS_SQL = _w(RACE_RESULTS_FULL_CTES) + """
SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS total_points, count(DISTINCT driver_name) AS drivers,
    count(DISTINCT race_id) AS races FROM rr GROUP BY race_year, team"""

DISTINCT_RACE_YEARS_SQL = _w_results_drop(RACE_RESULTS_FULL_CTES) + """
SELECT DISTINCT race_year FROM rr WHERE file_date = (SELECT max(file_date) FROM results)"""

_DUP_KEYS = {
    "results": ["resultId"], "qualifying": ["qualifyId"], "lap_times": ["raceId", "driverId", "lap"],
    "pit_stops": ["raceId", "driverId", "stop"], "drivers": ["driverId"], "constructors": ["constructorId"],
}


def _duplicate_part(t: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    nn = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    return f"""SELECT '{t}' AS table_name, a.file_date, a.n AS rows, a.n - b.n AS extra_copies,
    CAST(coalesce(c.n, 0) AS BIGINT) AS repeated_keys
FROM (SELECT file_date, count(*) AS n FROM {t} GROUP BY file_date) a
JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM {t}) GROUP BY file_date) b USING (file_date)
LEFT JOIN (SELECT file_date, count(*) AS n FROM (SELECT file_date, {k} FROM (SELECT DISTINCT * FROM {t})
    WHERE {nn} GROUP BY file_date, {k} HAVING count(*) > 1) GROUP BY file_date) c USING (file_date)"""


DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(_duplicate_part(t, k) for t, k in _DUP_KEYS.items())

_TWO_SNAPSHOTS = """snap AS (SELECT DISTINCT file_date FROM drivers ORDER BY file_date LIMIT 2),
a AS (SELECT DISTINCT * FROM drivers WHERE file_date = (SELECT min(file_date) FROM snap)),
b AS (SELECT DISTINCT * FROM drivers WHERE file_date = (SELECT max(file_date) FROM snap))"""

MERGE_UPSERT_DRIVERS_SQL = f"""WITH {_TWO_SNAPSHOTS}
SELECT * FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.driverId = a.driverId)
UNION ALL SELECT * FROM b"""

MERGE_INSERT_ONLY_DRIVERS_SQL = f"""WITH {_TWO_SNAPSHOTS}
SELECT * FROM a
UNION ALL SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.driverId = b.driverId)"""

DELETE_RESULTS_WHERE_SQL = _w(RESULTS_STATE_CTES) + """
SELECT result_id, race_id, driver_id, position, points FROM res_state
WHERE NOT coalesce(position > 10, false) AND NOT coalesce(points = 0, false)"""

DEDUPE_RESULTS_BY_RACE_DRIVER_SQL = """SELECT resultId, raceId, driverId, constructorId, position, points, file_date
FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId, file_date DESC) AS rn
      FROM results) WHERE rn = 1"""


def _dimension_changes_part(t: str, id_col: str, attrs: list[str], source: str) -> str:
    cols = ", ".join(f"CAST({a} AS VARCHAR) AS {a}" for a in attrs)
    return f"""SELECT '{t}' AS table_name, c.id, c.column_name, c.file_date, o.value AS old_value, c.value AS new_value
FROM (SELECT * FROM (SELECT DISTINCT CAST({id_col} AS BIGINT) AS id, file_date, {cols} FROM {source})
      UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(attrs)}))) c
JOIN (SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS prev_date
      FROM (SELECT DISTINCT file_date FROM {t})) p ON c.file_date = p.file_date
JOIN (SELECT * FROM (SELECT DISTINCT CAST({id_col} AS BIGINT) AS id, file_date, {cols} FROM {source})
      UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(attrs)}))) o
  ON o.id = c.id AND o.file_date = p.prev_date AND o.column_name = c.column_name
WHERE c.value IS DISTINCT FROM o.value"""


DIMENSION_CHANGES_SQL = "\nUNION ALL\n".join([
    _dimension_changes_part("constructors", "constructorId", ["constructorRef", "name", "nationality"],
                            "constructors"),
    _dimension_changes_part("circuits", "circuitId",
                            ["circuitRef", "name", "location", "country", "lat", "lng", "alt"], "circuits"),
    _dimension_changes_part("drivers", "driverId",
                            ["driverRef", "number", "code", "forename", "surname", "dob", "nationality"],
                            "(SELECT *, struct_extract(name, 'forename') AS forename, "
                            "struct_extract(name, 'surname') AS surname FROM drivers)"),
])

_RESULT_COLS = ["raceId", "driverId", "constructorId", "number", "grid", "position", "positionText",
                "positionOrder", "points", "laps", "time", "milliseconds", "fastestLap", "rank",
                "fastestLapTime", "fastestLapSpeed", "statusId"]

LATE_CORRECTIONS_REPORT_SQL = """WITH r AS (SELECT DISTINCT * FROM results),
dates AS (SELECT resultId, file_date, lag(file_date) OVER (PARTITION BY resultId ORDER BY file_date) AS prev_date,
    min(file_date) OVER (PARTITION BY resultId) AS first_file_date
    FROM (SELECT DISTINCT resultId, file_date FROM r)),
pairs AS (SELECT c.resultId, c.file_date, c.raceId, d.first_file_date, list_filter([""" + ", ".join(
    f"CASE WHEN c.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in _RESULT_COLS) + """], lambda x: x IS NOT NULL) AS ch
    FROM r c JOIN dates d ON c.resultId = d.resultId AND c.file_date = d.file_date
    JOIN r o ON o.resultId = c.resultId AND o.file_date = d.prev_date),
per AS (SELECT resultId, file_date, raceId, first_file_date, list_sort(list_distinct(flatten(list(ch)))) AS changed_columns
    FROM pairs GROUP BY ALL HAVING len(list_sort(list_distinct(flatten(list(ch))))) > 0),
years AS (SELECT DISTINCT raceId, year FROM races)
SELECT p.resultId, p.file_date, CAST(y.year AS INTEGER) AS race_year, p.first_file_date, p.changed_columns
FROM per p LEFT JOIN years y ON p.raceId = y.raceId"""

SCORED_RESULTS_FULL_SQL = _w(SCORED_CTES) + "SELECT * FROM scored"

_DRIVER_STATS = """stats AS (SELECT driver_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points
    FROM scored GROUP BY driver_name HAVING count(*) >= 50)"""

DOMINANT_DRIVERS_SQL = _w(SCORED_CTES, _DRIVER_STATS) + """
SELECT *, total_points / total_races AS avg_points FROM stats ORDER BY avg_points DESC"""

DOMINANT_TEAMS_SQL = _w(SCORED_CTES) + """
SELECT team_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
    CAST(sum(calculated_points) AS BIGINT) / count(*) AS avg_points
FROM scored WHERE race_year BETWEEN 2001 AND 2011 GROUP BY team_name HAVING count(*) >= 100
ORDER BY avg_points DESC"""

DOMINANT_DRIVERS_RANKED_SQL = _w(SCORED_CTES, _DRIVER_STATS) + """
SELECT *, total_points / total_races AS avg_points,
    CAST(rank() OVER (ORDER BY total_points / total_races DESC) AS INTEGER) AS driver_rank
FROM stats ORDER BY avg_points DESC"""

TOP_DRIVER_SEASONS_SQL = _w(SCORED_CTES, _DRIVER_STATS) + """,
top AS (SELECT driver_name FROM (SELECT driver_name,
    rank() OVER (ORDER BY total_points / total_races DESC) AS rk FROM stats) WHERE rk <= 10)
SELECT race_year, driver_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
    CAST(sum(calculated_points) AS BIGINT) / count(*) AS avg_points
FROM scored s WHERE EXISTS (SELECT 1 FROM top t WHERE t.driver_name IS NOT DISTINCT FROM s.driver_name)
GROUP BY race_year, driver_name ORDER BY race_year, avg_points DESC"""

_CONSTRUCTOR_STANDINGS = """cs AS (SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS total_points,
    count(*) FILTER (WHERE position = 1) AS wins FROM rr GROUP BY race_year, team),
csr AS (SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC) AS INTEGER) AS rank FROM cs)"""

_DRIVER_STANDINGS = """ds AS (SELECT driver_name, race_year, driver_nationality, team, CAST(sum(points) AS DOUBLE) AS total_points,
    count(*) FILTER (WHERE position = 1) AS wins FROM rr GROUP BY driver_name, race_year, driver_nationality, team),
dsr AS (SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC) AS INTEGER) AS rank FROM ds)"""

TEAM_TOTAL_WINS_SQL = _w(RACE_RESULTS_FULL_CTES, _CONSTRUCTOR_STANDINGS) + """
SELECT team, CAST(sum(wins) AS BIGINT) AS total_wins FROM csr GROUP BY team ORDER BY total_wins DESC"""

SEASON_CHAMPIONS_SQL = _w(RACE_RESULTS_FULL_CTES, _CONSTRUCTOR_STANDINGS, _DRIVER_STANDINGS) + """
SELECT race_year, 'driver' AS kind, driver_name AS name, total_points, wins FROM dsr WHERE rank = 1
UNION ALL
SELECT race_year, 'team' AS kind, team AS name, total_points, wins FROM csr WHERE rank = 1"""

DRIVER_STANDINGS_ALL_SEASONS_SQL = _w(RACE_RESULTS_FULL_CTES, _DRIVER_STANDINGS) + "SELECT * FROM dsr"

CHAMPIONSHIP_PROGRESSION_SQL = _w(RACE_RESULTS_FULL_CTES) + """,
rr2 AS (SELECT rr.*, ra.round FROM rr JOIN races_d ra ON rr.race_id = ra.race_id),
per_round AS (SELECT race_year, round, driver_name, CAST(sum(points) AS DOUBLE) AS pts FROM rr2 GROUP BY ALL),
rounds AS (SELECT DISTINCT race_year, round FROM rr2),
firsts AS (SELECT race_year, driver_name, min(round) AS fr FROM per_round GROUP BY ALL),
grid AS (SELECT f.race_year, r.round, f.driver_name FROM firsts f JOIN rounds r
    ON f.race_year = r.race_year AND r.round >= f.fr),
cum AS (SELECT g.race_year, g.round, g.driver_name, sum(p.pts) OVER (PARTITION BY g.race_year, g.driver_name
    ORDER BY g.round ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS points_to_date
    FROM grid g LEFT JOIN per_round p ON p.race_year = g.race_year AND p.round = g.round
    AND p.driver_name IS NOT DISTINCT FROM g.driver_name)
SELECT race_year, round, driver_name, points_to_date,
    CAST(rank() OVER (PARTITION BY race_year, round ORDER BY points_to_date DESC) AS INTEGER) AS rank_to_date
FROM cum"""

WINS_BY_CIRCUIT_SQL = _w(RACE_RESULTS_FULL_CTES) + """
SELECT circuit_location, team, count(*) AS wins FROM rr WHERE position = 1 GROUP BY ALL"""

LAP_TIME_STATS_SQL = _w(LAP_TIMES_STATE_CTES) + """
SELECT race_id, driver_id, count(*) AS laps, min(milliseconds) AS best_ms, max(milliseconds) AS worst_ms,
    avg(milliseconds) AS mean_ms FROM lt_state GROUP BY race_id, driver_id"""

FASTEST_LAP_PER_RACE_SQL = _w(LAP_TIMES_STATE_CTES) + """
SELECT race_id, driver_id, lap, milliseconds FROM (SELECT *, min(milliseconds) OVER (PARTITION BY race_id) AS best
    FROM lt_state) WHERE milliseconds = best"""

PIT_STOP_SUMMARY_SQL = _w(PIT_STOPS_STATE_CTES) + """
SELECT race_id, driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
    max(milliseconds) AS longest_ms FROM ps_state WHERE driver_id IS NOT NULL GROUP BY race_id, driver_id"""

GRID_TO_FINISH_SQL = _w(RESULTS_STATE_CTES, RACES_CTE) + """
SELECT r.driver_id, ra.race_year, count(*) AS starts, CAST(sum(r.grid - r.position) AS BIGINT) AS places_gained
FROM res_state r JOIN races_d ra ON r.race_id = ra.race_id
WHERE r.grid > 0 AND r.position IS NOT NULL AND r.driver_id IS NOT NULL GROUP BY ALL"""

QUALIFYING_VS_RESULT_SQL = _w(RESULTS_STATE_CTES, QUALIFYING_STATE_CTES) + """
SELECT q.qualify_id, r.result_id, q.race_id, q.driver_id, q.position, r.position_order,
    q.position - r.position_order AS delta
FROM qu_state q JOIN res_state r ON q.race_id = r.race_id AND q.driver_id = r.driver_id"""

DRIVER_CAREER_SUMMARY_SQL = _w(RESULTS_STATE_CTES, RACES_CTE) + """
SELECT r.driver_id, count(*) AS starts, count(*) FILTER (WHERE r.position = 1) AS wins,
    CAST(sum(r.points) AS DOUBLE) AS points, min(ra.race_year) AS first_season, max(ra.race_year) AS last_season
FROM res_state r JOIN races_d ra ON r.race_id = ra.race_id WHERE r.driver_id IS NOT NULL GROUP BY r.driver_id"""

HOT_DRIVER_LAPS_SQL = _w(LAP_TIMES_STATE_CTES, DRIVERS_CTE) + """
SELECT l.driver_id, d.name, count(*) AS laps FROM lt_state l JOIN drivers_d d ON l.driver_id = d.driver_id
GROUP BY l.driver_id, d.name"""

# Query name -> SQL stating its result.
BY_QUERY = {
    "races_filtered": RACES_FILTERED_SQL,
    "driver_points_by_year": DRIVER_POINTS_BY_YEAR_SQL,
    "drivers_per_nationality": DRIVERS_PER_NATIONALITY_SQL,
    "youngest_driver_dob": YOUNGEST_DRIVER_DOB_SQL,
    "rank_drivers_by_age": RANK_DRIVERS_BY_AGE_SQL,
    "season_team_points": SEASON_TEAM_POINTS_SQL,
    "distinct_race_years": DISTINCT_RACE_YEARS_SQL,
    "duplicate_report": DUPLICATE_REPORT_SQL,
    "merge_upsert_drivers": MERGE_UPSERT_DRIVERS_SQL,
    "merge_insert_only_drivers": MERGE_INSERT_ONLY_DRIVERS_SQL,
    "delete_results_where": DELETE_RESULTS_WHERE_SQL,
    "dedupe_results_by_race_driver": DEDUPE_RESULTS_BY_RACE_DRIVER_SQL,
    "dimension_changes": DIMENSION_CHANGES_SQL,
    "late_corrections_report": LATE_CORRECTIONS_REPORT_SQL,
    "scored_results_full": SCORED_RESULTS_FULL_SQL,
    "dominant_drivers": DOMINANT_DRIVERS_SQL,
    "dominant_teams": DOMINANT_TEAMS_SQL,
    "dominant_drivers_ranked": DOMINANT_DRIVERS_RANKED_SQL,
    "top_driver_seasons": TOP_DRIVER_SEASONS_SQL,
    "team_total_wins": TEAM_TOTAL_WINS_SQL,
    "season_champions": SEASON_CHAMPIONS_SQL,
    "driver_standings_all_seasons": DRIVER_STANDINGS_ALL_SEASONS_SQL,
    "championship_progression": CHAMPIONSHIP_PROGRESSION_SQL,
    "wins_by_circuit": WINS_BY_CIRCUIT_SQL,
    "lap_time_stats": LAP_TIME_STATS_SQL,
    "fastest_lap_per_race": FASTEST_LAP_PER_RACE_SQL,
    "pit_stop_summary": PIT_STOP_SUMMARY_SQL,
    "grid_to_finish": GRID_TO_FINISH_SQL,
    "qualifying_vs_result": QUALIFYING_VS_RESULT_SQL,
    "driver_career_summary": DRIVER_CAREER_SUMMARY_SQL,
    "hot_driver_laps": HOT_DRIVER_LAPS_SQL,
}

# ---- outputs of jobs that write tables ---------------------------------------------

_PROJ = "result_id, race_id, driver_id, position, points"
_RESULTS_DROPS = "res_drops AS (SELECT file_date, CAST(row_number() OVER (ORDER BY file_date) AS INTEGER) AS v FROM (SELECT DISTINCT file_date FROM res_dedup))"

LOAD_AUDIT_PER_RACE_SQL = _w(RESULTS_STATE_CTES, LAP_TIMES_STATE_CTES, QUALIFYING_STATE_CTES) + """
SELECT 'results' AS table_name, race_id, count(*) AS row_count FROM res_state GROUP BY race_id
UNION ALL SELECT 'lap_times', race_id, count(*) FROM lt_state GROUP BY race_id
UNION ALL SELECT 'qualifying', race_id, count(*) FROM qu_state GROUP BY race_id"""

RAW_TABLES_IN_PLACE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in _TABLES)

UPDATE_RESULTS_WHERE_SQL = _w(RESULTS_STATE_CTES) + """
SELECT result_id, race_id, driver_id, position,
    CASE WHEN position <= 10 THEN CAST(11 - position AS FLOAT) ELSE points END AS points FROM res_state"""

RELOAD_EMPTIED_PARTITION_SQL = _w(RESULTS_STATE_CTES) + """,
second_drop AS (SELECT DISTINCT CAST(raceId AS BIGINT) AS race_id FROM results WHERE file_date =
    (SELECT file_date FROM (SELECT DISTINCT file_date FROM results) ORDER BY file_date LIMIT 1 OFFSET 1))
SELECT """ + _PROJ + """ FROM res_state WHERE race_id NOT IN (SELECT race_id FROM second_drop)"""

APPEND_KEEPS_DUPLICATES_SQL = f"""WITH snaps AS (SELECT DISTINCT file_date FROM drivers ORDER BY file_date LIMIT 2)
SELECT CAST(driverId AS BIGINT) AS driver_id, driverRef AS driver_ref, {_int('number')} AS number, code,
    struct_extract(name, 'forename') || ' ' || struct_extract(name, 'surname') AS name,
    CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) AS dob, nationality
FROM drivers WHERE file_date IN (SELECT file_date FROM snaps)"""

# Row history of the upserted results: each drop's written rows (+1) and the rows they replaced (-1).
_HISTORY_CTES = RESULTS_STATE_CTES + ",\n" + _RESULTS_DROPS + """,
keyed AS (SELECT *, lead(file_date) OVER (PARTITION BY result_id, race_id ORDER BY file_date) AS next_date FROM res_dedup),
hist AS (SELECT """ + _PROJ + """, k.file_date, d.v AS _version, 1 AS _weight FROM keyed k JOIN res_drops d ON d.file_date = k.file_date
    UNION ALL
    SELECT """ + _PROJ + """, k.file_date, d.v AS _version, -1 AS _weight FROM keyed k JOIN res_drops d ON d.file_date = k.next_date)"""

RECORD_CHANGES_SQL = _w(_HISTORY_CTES) + """
SELECT h.*, CAST(d.file_date AS TIMESTAMP) AS _changed_at, 'MERGE' AS _operation FROM hist h
JOIN res_drops d ON d.v = h._version"""

READ_CURRENT_SQL = _w(RESULTS_STATE_CTES) + f"SELECT {_PROJ}, file_date FROM res_state"

AS_OF_VERSION_SQL = _w(_HISTORY_CTES) + """,
summed AS (SELECT """ + _PROJ + """, file_date, CAST(sum(_weight) AS BIGINT) AS n FROM hist WHERE _version <= 2 GROUP BY ALL)
SELECT """ + _PROJ + """, file_date FROM summed, range(n) WHERE n > 0"""

CHANGE_HISTORY_SQL = _w(_HISTORY_CTES) + """
SELECT h._version, CAST(d.file_date AS TIMESTAMP) AS _changed_at, 'MERGE' AS _operation,
    count(*) FILTER (WHERE _weight = 1) AS rows_added, count(*) FILTER (WHERE _weight = -1) AS rows_removed
FROM hist h JOIN res_drops d ON d.v = h._version GROUP BY ALL"""

EXPIRE_HISTORY_SQL = _w(_HISTORY_CTES) + """,
cut AS (SELECT max(v) AS b FROM res_drops WHERE CAST(file_date AS TIMESTAMP) <=
    (SELECT max(CAST(file_date AS TIMESTAMP)) FROM res_drops) - INTERVAL 7 DAY),
base AS (SELECT sum(_weight) AS n FROM hist WHERE _version <= (SELECT b FROM cut))
SELECT d.v AS _version, CAST(d.file_date AS TIMESTAMP) AS _changed_at, 'MERGE' AS _operation,
    CAST((SELECT n FROM base) AS BIGINT) AS rows_added, CAST(0 AS BIGINT) AS rows_removed
FROM res_drops d WHERE d.v = (SELECT b FROM cut)
UNION ALL
SELECT h._version, CAST(d.file_date AS TIMESTAMP), 'MERGE', count(*) FILTER (WHERE _weight = 1),
    count(*) FILTER (WHERE _weight = -1)
FROM hist h JOIN res_drops d ON d.v = h._version WHERE h._version > (SELECT b FROM cut) GROUP BY ALL"""

STREAM_LAP_TIMES_DEDUPE_SQL = """WITH l AS (SELECT DISTINCT CAST(raceId AS BIGINT) AS race_id, CAST(driverId AS BIGINT) AS driver_id,
    lap, position, milliseconds, file_date FROM lap_times)
SELECT race_id, driver_id, lap, position, milliseconds, file_date FROM (
    SELECT *, min(file_date) OVER (PARTITION BY race_id, driver_id, lap) AS first FROM l) WHERE file_date = first"""

STREAM_PIT_STOPS_LATE_SQL = """WITH k AS (SELECT DISTINCT CAST(raceId AS BIGINT) AS race_id, CAST(driverId AS BIGINT) AS driver_id,
    stop, file_date FROM pit_stops)
SELECT race_id, driver_id, stop, file_date, first_file_date FROM (
    SELECT *, min(file_date) OVER (PARTITION BY race_id) AS first_file_date FROM k) WHERE file_date > first_file_date"""

_TOUCHED_SEASONS = """touched AS (SELECT DISTINCT race_year FROM rr WHERE file_date = (SELECT max(file_date) FROM results))"""

DRIVER_STANDINGS_SQL = _w_results_drop(RACE_RESULTS_FULL_CTES, _DRIVER_STANDINGS, _TOUCHED_SEASONS) + """
SELECT * FROM dsr WHERE race_year IN (SELECT race_year FROM touched)
   OR (race_year IS NULL AND EXISTS (SELECT 1 FROM touched WHERE race_year IS NULL))"""

CONSTRUCTOR_STANDINGS_SQL = _w_results_drop(RACE_RESULTS_FULL_CTES, _CONSTRUCTOR_STANDINGS, _TOUCHED_SEASONS) + """
SELECT * FROM csr WHERE race_year IN (SELECT race_year FROM touched)
   OR (race_year IS NULL AND EXISTS (SELECT 1 FROM touched WHERE race_year IS NULL))"""

QUARANTINE_ORPHAN_RESULTS_SQL = _w(RESULTS_STATE_CTES, RACES_CTE, DRIVERS_CTE, CONSTRUCTORS_CTE) + """
SELECT result_id, race_id, driver_id, constructor_id, reason FROM (
  SELECT r.*, CASE WHEN r.race_id IS NULL OR r.race_id NOT IN (SELECT race_id FROM races_d) THEN 'race'
      WHEN r.driver_id IS NULL OR r.driver_id NOT IN (SELECT driver_id FROM drivers_d) THEN 'driver'
      WHEN r.constructor_id IS NULL OR r.constructor_id NOT IN (SELECT constructor_id FROM constructors_d)
      THEN 'constructor' END AS reason FROM res_state r) WHERE reason IS NOT NULL"""

INGEST_DROP_ALL_SQL = "WITH d AS (SELECT max(file_date) AS d FROM results)\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS dataset, (SELECT count(*) FROM {t} WHERE file_date = (SELECT d FROM d)) AS rows_in_drop"
    for t in _TABLES)

RERUN_DROP_IDEMPOTENT_SQL = _w(RESULTS_STATE_CTES, PIT_STOPS_STATE_CTES, LAP_TIMES_STATE_CTES,
                               QUALIFYING_STATE_CTES) + """,
nulls AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM pit_stops
    WHERE file_date = (SELECT max(file_date) FROM results) AND driverId IS NULL))
SELECT 'results' AS table_name, count(*) AS rows_before, count(*) AS rows_after, 0 AS rows_changed FROM res_state
UNION ALL SELECT 'pit_stops', count(*), count(*) + (SELECT n FROM nulls), 0 FROM ps_state
UNION ALL SELECT 'lap_times', count(*), count(*), 0 FROM lt_state
UNION ALL SELECT 'qualifying', count(*), count(*), 0 FROM qu_state"""

RESUME_AFTER_STOP_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(0 AS BIGINT) AS rows_differing" for t in _TABLES + (
        "race_results", "driver_standings", "constructor_standings", "calculated_race_results"))

# Job name -> SQL stating its result.
JOB_SQL = {
    "load_audit_per_race": LOAD_AUDIT_PER_RACE_SQL,
    "raw_tables_in_place": RAW_TABLES_IN_PLACE_SQL,
    "update_results_where": UPDATE_RESULTS_WHERE_SQL,
    "reload_emptied_partition": RELOAD_EMPTIED_PARTITION_SQL,
    "append_keeps_duplicates": APPEND_KEEPS_DUPLICATES_SQL,
    "record_changes": RECORD_CHANGES_SQL,
    "read_current": READ_CURRENT_SQL,
    "as_of_version": AS_OF_VERSION_SQL,
    "as_of_timestamp": AS_OF_VERSION_SQL,
    "change_history": CHANGE_HISTORY_SQL,
    "restore_deleted_rows": READ_CURRENT_SQL,
    "expire_history": EXPIRE_HISTORY_SQL,
    "stream_results_upsert": READ_CURRENT_SQL,
    "stream_lap_times_dedupe": STREAM_LAP_TIMES_DEDUPE_SQL,
    "stream_pit_stops_late": STREAM_PIT_STOPS_LATE_SQL,
    "stream_driver_standings": DRIVER_STANDINGS_ALL_SEASONS_SQL,
    "driver_standings": DRIVER_STANDINGS_SQL,
    "constructor_standings": CONSTRUCTOR_STANDINGS_SQL,
    "scored_results_full": SCORED_RESULTS_FULL_SQL,
    "quarantine_orphan_results": QUARANTINE_ORPHAN_RESULTS_SQL,
    "ingest_drop_all": INGEST_DROP_ALL_SQL,
    "rerun_drop_idempotent": RERUN_DROP_IDEMPOTENT_SQL,
    "resume_after_stop": RESUME_AFTER_STOP_SQL,
}
