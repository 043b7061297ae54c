"""Reference SQL (DuckDB dialect) for the tables every report starts from.

Each constant states, over the raw feed tables named ``circuits``, ``races``,
``constructors``, ``drivers``, ``results``, ``pit_stops``, ``lap_times`` and
``qualifying``, what a processed or presentation table holds after every
drop has been loaded in date order.  Tests run the Spark jobs and these
statements over the same files and compare the rows.  Lineage and audit
columns are left out: they hold load times.
"""

from __future__ import annotations


def latest_drop_sql(table: str) -> str:
    """Rows of the table's latest drop, exact copies once."""
    return (
        f"SELECT DISTINCT * FROM {table} "
        f"WHERE file_date = (SELECT max(file_date) FROM {table})"
    )


PROCESSED_CIRCUITS_SQL = f"""
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
       lat AS latitude, lng AS longitude,
       CASE WHEN regexp_matches(alt, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(alt) AS INTEGER) END AS altitude,
       file_date
FROM ({latest_drop_sql('circuits')})
"""

PROCESSED_RACES_SQL = f"""
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name, date, time,
       CASE WHEN regexp_matches(time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
            THEN CAST(date AS TIMESTAMP) + CAST(time AS INTERVAL) END AS race_timestamp,
       file_date
FROM ({latest_drop_sql('races')})
"""

PROCESSED_CONSTRUCTORS_SQL = f"""
SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality, file_date
FROM ({latest_drop_sql('constructors')})
"""

DRIVER_COLUMNS_SQL = """
driverId AS driver_id, driverRef AS driver_ref, number, code,
struct_extract(name, 'forename') || ' ' || struct_extract(name, 'surname') AS name,
dob, nationality, file_date
"""

PROCESSED_DRIVERS_SQL = f"""
SELECT {DRIVER_COLUMNS_SQL} FROM ({latest_drop_sql('drivers')})
"""

# Results of each drop after the per-drop reduction: one row per race and
# driver, the lowest result id.
RESULTS_BY_DROP_SQL = """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, number, grid, position, positionText AS position_text,
       positionOrder AS position_order, points, laps, time, milliseconds,
       fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
       fastestLapSpeed AS fastest_lap_speed, file_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) AS rn
  FROM results
) WHERE rn = 1
"""

PROCESSED_RESULTS_SQL = f"""
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY result_id, race_id ORDER BY file_date DESC) AS rk
  FROM ({RESULTS_BY_DROP_SQL})
) WHERE rk = 1
"""


def latest_fact_sql(table: str, keys: str, columns: str) -> str:
    """For each key, the row of the latest drop that carried it."""
    return f"""
SELECT {columns}, file_date FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY file_date DESC) AS rk FROM {table}
) WHERE rk = 1
"""


PROCESSED_LAP_TIMES_SQL = latest_fact_sql(
    "lap_times", "raceId, driverId, lap",
    "raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds",
)

PROCESSED_PIT_STOPS_SQL = latest_fact_sql(
    "pit_stops", "raceId, driverId, stop",
    "raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds",
)

PROCESSED_QUALIFYING_SQL = latest_fact_sql(
    "qualifying", "qualifyId, raceId",
    "qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, "
    "constructorId AS constructor_id, number, position, q1, q2, q3",
)

# Every drop's wide result rows: results of a drop meet that drop's dimensions.
RACE_RESULT_ROWS_SQL = f"""
SELECT r.race_id AS result_race_id, ra.year AS race_year, ra.name AS race_name, ra.date AS race_date,
       ci.location AS circuit_location, r.driver_id,
       struct_extract(d.name, 'forename') || ' ' || struct_extract(d.name, 'surname') AS driver_name,
       d.number AS driver_number, d.nationality AS driver_nationality, co.name AS team,
       r.grid, r.fastest_lap, r.time AS race_time, r.points, r.position, r.file_date
FROM ({RESULTS_BY_DROP_SQL}) r
JOIN (SELECT DISTINCT * FROM races) ra ON ra.raceId = r.race_id AND ra.file_date = r.file_date
JOIN (SELECT DISTINCT * FROM circuits) ci ON ci.circuitId = ra.circuitId AND ci.file_date = r.file_date
JOIN (SELECT DISTINCT * FROM drivers) d ON d.driverId = r.driver_id AND d.file_date = r.file_date
JOIN (SELECT DISTINCT * FROM constructors) co ON co.constructorId = r.constructor_id AND co.file_date = r.file_date
"""

RACE_RESULTS_SQL = f"""
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY result_race_id, driver_id ORDER BY file_date DESC) AS rk
  FROM ({RACE_RESULT_ROWS_SQL})
) WHERE rk = 1
"""

# Scored top-ten finishes of each drop.
CALCULATED_ROWS_SQL = f"""
SELECT ra.year AS race_year, co.name AS team_name, r.driver_id,
       struct_extract(d.name, 'forename') || ' ' || struct_extract(d.name, 'surname') AS driver_name,
       r.race_id, r.position, CAST(trunc(r.points) AS INTEGER) AS points,
       11 - r.position AS calculated_points, r.file_date
FROM ({RESULTS_BY_DROP_SQL}) r
JOIN (SELECT DISTINCT * FROM drivers) d ON d.driverId = r.driver_id AND d.file_date = r.file_date
JOIN (SELECT DISTINCT * FROM constructors) co ON co.constructorId = r.constructor_id AND co.file_date = r.file_date
JOIN (SELECT DISTINCT * FROM races) ra ON ra.raceId = r.race_id AND ra.file_date = r.file_date
WHERE r.position <= 10
"""

CALCULATED_RACE_RESULTS_SQL = f"""
WITH s AS ({CALCULATED_ROWS_SQL}),
first_seen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date) AS k FROM s) WHERE k = 1
),
last_seen AS (
  SELECT *, count(*) OVER (PARTITION BY driver_id, race_id) AS drops FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC) AS k2 FROM s)
)
SELECT f.race_year, f.team_name, f.driver_id, f.driver_name, f.race_id,
       l.position, l.points, l.calculated_points, l.drops > 1 AS updated
FROM first_seen f JOIN last_seen l ON l.driver_id = f.driver_id AND l.race_id = f.race_id AND l.k2 = 1
"""
