"""Plain SQL statements of what the upkeep jobs return, for DuckDB over the raw drop tables."""

from __future__ import annotations

from dropline.plans.racing.sql_equivalents import (
    _DRIVER_STANDINGS,
    LAP_TIMES_STATE_CTES,
    LAST_DROP_CTE,
    PIT_STOPS_STATE_CTES,
    QUALIFYING_STATE_CTES,
    RACE_RESULTS_FULL_CTES,
    RESULTS_STATE_CTES,
)

_DIMENSIONS = ("races", "circuits", "drivers", "constructors")

# Every date of interest with the snapshot of each dimension that was current then.
_CURRENT_SNAPSHOTS = ("dates AS (" + " UNION ".join(f"SELECT file_date AS d FROM {t}" for t in ("results", *_DIMENSIONS))
                      + "),\ncurrent AS (SELECT d, " + ", ".join(
                          f"(SELECT max(file_date) FROM {t} WHERE file_date <= d) AS {t}_date" for t in _DIMENSIONS)
                      + " FROM dates)")

LATE_DIMENSION_BACKFILL_SQL = f"""WITH {LAST_DROP_CTE},
{RESULTS_STATE_CTES},
{_CURRENT_SNAPSHOTS},
matches AS (SELECT r.result_id, r.race_id, r.driver_id, r.file_date, c.d, ra.year AS race_year,
    struct_extract(dr.name, 'forename') || ' ' || struct_extract(dr.name, 'surname') AS driver_name, co.name AS team
    FROM res_state r JOIN current c ON c.d >= r.file_date
    JOIN (SELECT DISTINCT raceId, circuitId, year, file_date FROM races) ra ON ra.raceId = r.race_id AND ra.file_date = c.races_date
    JOIN (SELECT DISTINCT circuitId, file_date FROM circuits) ci ON ci.circuitId = ra.circuitId AND ci.file_date = c.circuits_date
    JOIN (SELECT DISTINCT driverId, name, file_date FROM drivers) dr ON dr.driverId = r.driver_id AND dr.file_date = c.drivers_date
    JOIN (SELECT DISTINCT constructorId, name, file_date FROM constructors) co
        ON co.constructorId = r.constructor_id AND co.file_date = c.constructors_date)
SELECT result_id, race_id, driver_id, file_date, d AS matched_date, race_year, driver_name, team FROM matches
QUALIFY d = min(d) OVER (PARTITION BY result_id, race_id) AND d > file_date"""

RECONCILE_SCORED_RESULTS_SQL = f"""WITH {LAST_DROP_CTE},
{RESULTS_STATE_CTES},
{_CURRENT_SNAPSHOTS},
known AS (SELECT c.d, r.* FROM res_dedup r JOIN current c ON c.d = r.file_date OR c.d = (SELECT max(d) FROM dates)
    WHERE EXISTS (SELECT 1 FROM races WHERE raceId = r.race_id AND file_date = c.races_date)
    AND EXISTS (SELECT 1 FROM drivers WHERE driverId = r.driver_id AND file_date = c.drivers_date)
    AND EXISTS (SELECT 1 FROM constructors WHERE constructorId = r.constructor_id AND file_date = c.constructors_date)),
merged AS (SELECT driver_id, race_id, position, CAST(trunc(points) AS INTEGER) AS points FROM known
    WHERE d = file_date AND position <= 10
    QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC) = 1),
latest AS (SELECT result_id, driver_id, race_id, position, CAST(trunc(points) AS INTEGER) AS points, file_date FROM res_state
    QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC) = 1),
expected AS (SELECT l.driver_id, l.race_id, l.position, l.points FROM latest l WHERE position <= 10 AND EXISTS (
    SELECT 1 FROM known k WHERE k.d = (SELECT max(d) FROM dates) AND k.result_id = l.result_id AND k.race_id = l.race_id
        AND k.file_date = l.file_date))
SELECT coalesce(m.driver_id, e.driver_id) AS driver_id, coalesce(m.race_id, e.race_id) AS race_id,
    CASE WHEN e.race_id IS NULL THEN 'stale' WHEN m.race_id IS NULL THEN 'missing' ELSE 'changed' END AS issue,
    m.position AS stored_position, m.points AS stored_points, e.position AS expected_position, e.points AS expected_points
FROM merged m FULL JOIN expected e ON m.driver_id = e.driver_id AND m.race_id = e.race_id
WHERE e.race_id IS NULL OR m.race_id IS NULL OR m.position IS DISTINCT FROM e.position OR m.points IS DISTINCT FROM e.points"""


def _driver_row_counts(without: int | None) -> str:
    """Rows of every table that names drivers, built from raw drops that may lack one driver."""
    tables = "".join(f"{t} AS (SELECT * FROM main.{t} WHERE driverId IS DISTINCT FROM {without}),\n"
                     for t in ("drivers", "results", "pit_stops", "lap_times", "qualifying")) if without else ""
    counted = {
        "drivers": "drivers_rows", "results": "res_state", "pit_stops": "ps_state", "lap_times": "lt_state",
        "qualifying": "qu_state", "race_results": "rr", "driver_standings": "dsr",
        "calculated_race_results": "rr_scored", "results_history": "hist"}
    return f"""WITH {tables}{LAST_DROP_CTE},
{RACE_RESULTS_FULL_CTES},
{_DRIVER_STANDINGS},
{PIT_STOPS_STATE_CTES},
{LAP_TIMES_STATE_CTES},
{QUALIFYING_STATE_CTES},
rr_scored AS (SELECT r.result_id FROM res_state r JOIN drivers_d dr ON r.driver_id = dr.driver_id
    JOIN constructors_d co ON r.constructor_id = co.constructor_id JOIN races_d ra ON r.race_id = ra.race_id
    WHERE r.position BETWEEN 1 AND 10),
hist AS (SELECT result_id FROM res_dedup UNION ALL SELECT result_id FROM (SELECT result_id, lead(file_date) OVER (
    PARTITION BY result_id, race_id ORDER BY file_date) AS replaced FROM res_dedup) WHERE replaced IS NOT NULL)
""" + "\nUNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS n FROM {cte}" for name, cte in counted.items())


ERASE_DRIVER_SQL = f"""SELECT b.table_name, b.n AS rows_before, a.n AS rows_after
FROM ({_driver_row_counts(None)}) b JOIN ({_driver_row_counts(1)}) a ON a.table_name = b.table_name"""

UPKEEP_SQL = {
}
