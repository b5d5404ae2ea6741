-- Row counts of all twelve tables after processing every delivery in order.
WITH bound AS (SELECT (SELECT max(file_date) FROM (SELECT file_date FROM circuits UNION ALL SELECT file_date FROM races UNION ALL SELECT file_date FROM constructors UNION ALL SELECT file_date FROM drivers UNION ALL SELECT file_date FROM results UNION ALL SELECT file_date FROM pit_stops UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM qualifying)) AS d),
res AS (SELECT * FROM results WHERE file_date <= (SELECT d FROM bound)),
joined AS (
    SELECT ra.year AS race_year, d.name.forename || ' ' || d.name.surname AS driver_name,
           d.nationality AS driver_nationality, co.name AS team, r.position, r.file_date,
           ra.raceId AS race_id
    FROM res r
    JOIN races ra ON r.raceId = ra.raceId AND ra.file_date = r.file_date
    JOIN circuits ci ON ra.circuitId = ci.circuitId AND ci.file_date = r.file_date
    JOIN drivers d ON r.driverId = d.driverId AND d.file_date = r.file_date
    JOIN constructors co ON r.constructorId = co.constructorId AND co.file_date = r.file_date
),
current_results AS (
    SELECT * FROM joined j WHERE j.file_date = (SELECT max(k.file_date) FROM joined k WHERE k.race_id = j.race_id)
),
latest_results AS (
    SELECT * FROM res r
    WHERE r.raceId IS NOT NULL
      AND r.file_date = (SELECT max(x.file_date) FROM res x WHERE x.raceId = r.raceId)
),
scored AS (
    SELECT r.raceId
    FROM latest_results r
    JOIN (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races WHERE file_date <= (SELECT d FROM bound))) ra
      ON r.raceId = ra.raceId
    JOIN (SELECT * FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers WHERE file_date <= (SELECT d FROM bound))) dr
      ON r.driverId = dr.driverId
    JOIN (SELECT * FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors WHERE file_date <= (SELECT d FROM bound))) co
      ON r.constructorId = co.constructorId
    WHERE r.position <= 10
)
SELECT 'circuits' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits WHERE file_date <= (SELECT d FROM bound))
UNION ALL
SELECT 'races' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM races WHERE file_date = (SELECT max(file_date) FROM races WHERE file_date <= (SELECT d FROM bound))
UNION ALL
SELECT 'constructors' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors WHERE file_date <= (SELECT d FROM bound))
UNION ALL
SELECT 'drivers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers WHERE file_date <= (SELECT d FROM bound))
UNION ALL
SELECT 'results', count(*) FROM results t WHERE t.file_date = (SELECT max(x.file_date) FROM results x WHERE x.raceId IS NOT DISTINCT FROM t.raceId AND x.file_date <= (SELECT d FROM bound))
UNION ALL
SELECT 'pit_stops', count(*) FROM pit_stops t WHERE t.file_date = (SELECT max(x.file_date) FROM pit_stops x WHERE x.raceId IS NOT DISTINCT FROM t.raceId AND x.file_date <= (SELECT d FROM bound))
UNION ALL
SELECT 'lap_times', count(*) FROM lap_times t WHERE t.file_date = (SELECT max(x.file_date) FROM lap_times x WHERE x.raceId IS NOT DISTINCT FROM t.raceId AND x.file_date <= (SELECT d FROM bound))
UNION ALL
SELECT 'qualifying', count(*) FROM qualifying t WHERE t.file_date = (SELECT max(x.file_date) FROM qualifying x WHERE x.raceId IS NOT DISTINCT FROM t.raceId AND x.file_date <= (SELECT d FROM bound))
UNION ALL
SELECT 'race_results', count(*) FROM current_results
UNION ALL SELECT 'driver_standings', count(*) FROM (SELECT DISTINCT race_year, driver_name, driver_nationality, team FROM current_results)
UNION ALL SELECT 'constructor_standings', count(*) FROM (SELECT DISTINCT race_year, team FROM current_results)
UNION ALL SELECT 'calculated_race_results', count(*) FROM scored
