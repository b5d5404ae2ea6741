-- Current race results in the seasons the newest results delivery touches (all columns but the run time).
WITH joined AS (
    SELECT ra.year AS race_year, ra.name AS race_name,
           CASE WHEN regexp_full_match(ra.time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(strftime(ra.date, '%Y-%m-%d') || ' ' || ra.time, '%Y-%m-%d %H:%M:%S') END AS race_date,
           ci.location AS circuit_location, d.name.forename || ' ' || d.name.surname AS driver_name,
           d.number AS driver_number, d.nationality AS driver_nationality, co.name AS team, r.grid,
           r.fastestLap AS fastest_lap, r.time AS race_time, r.points, r.position, r.file_date,
           ra.raceId AS race_id
    FROM results r
    JOIN races ra ON r.raceId = ra.raceId AND ra.file_date = r.file_date
    JOIN circuits ci ON ra.circuitId = ci.circuitId AND ci.file_date = r.file_date
    JOIN drivers d ON r.driverId = d.driverId AND d.file_date = r.file_date
    JOIN constructors co ON r.constructorId = co.constructorId AND co.file_date = r.file_date
),
current_results AS (
    SELECT * FROM joined j WHERE j.file_date = (SELECT max(k.file_date) FROM joined k WHERE k.race_id = j.race_id)
)
SELECT * FROM current_results
WHERE race_year IN (SELECT race_year FROM joined WHERE file_date = (SELECT max(file_date) FROM results))
