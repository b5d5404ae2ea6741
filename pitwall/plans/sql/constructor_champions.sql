-- Teams leading their season's standings (ties give several rows).
WITH joined AS (
    SELECT ra.year AS race_year, ra.name AS race_name, ci.location AS circuit_location,
           d.name.forename || ' ' || d.name.surname AS driver_name, d.number AS driver_number,
           d.nationality AS driver_nationality, co.name AS team, r.grid,
           r.fastestLap AS fastest_lap, r.time AS race_time, r.points, r.position,
           r.file_date, ra.raceId AS race_id
    FROM results r
    JOIN races ra ON r.raceId = ra.raceId AND ra.file_date = r.file_date
    JOIN circuits ci ON ra.circuitId = ci.circuitId AND ci.file_date = r.file_date
    JOIN drivers d ON r.driverId = d.driverId AND d.file_date = r.file_date
    JOIN constructors co ON r.constructorId = co.constructorId AND co.file_date = r.file_date
),
current_results AS (
    SELECT * FROM joined j
    WHERE j.file_date = (SELECT max(k.file_date) FROM joined k WHERE k.race_id = j.race_id)
),
standings AS (
    SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS total_points,
           CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins,
           rank() OVER (PARTITION BY race_year
                        ORDER BY sum(points) DESC NULLS LAST,
                                 count(*) FILTER (WHERE position = 1) DESC) AS rk
    FROM current_results GROUP BY race_year, team
)
SELECT race_year, team, total_points, wins FROM standings WHERE rk = 1
