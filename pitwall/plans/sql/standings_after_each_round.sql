-- Driver standings after every round with current rows, per season.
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
rounds AS (
    SELECT raceId, round FROM races WHERE file_date = (SELECT max(file_date) FROM races)
),
rows_with_round AS (
    SELECT c.*, r.round FROM current_results c JOIN rounds r ON c.race_id = r.raceId
    WHERE r.round IS NOT NULL
),
season_rounds AS (SELECT DISTINCT race_year, round FROM rows_with_round),
entries AS (SELECT DISTINCT race_year, driver_name, driver_nationality, team FROM rows_with_round),
totals AS (
    SELECT s.race_year, s.round, e.driver_name, e.driver_nationality, e.team,
           CAST(sum(w.points) AS DOUBLE) AS total_points,
           CAST(count(*) FILTER (WHERE w.position = 1) AS BIGINT) AS wins
    FROM season_rounds s
    JOIN entries e ON e.race_year IS NOT DISTINCT FROM s.race_year
    JOIN rows_with_round w
      ON w.race_year IS NOT DISTINCT FROM s.race_year AND w.round <= s.round
     AND w.driver_name IS NOT DISTINCT FROM e.driver_name
     AND w.driver_nationality IS NOT DISTINCT FROM e.driver_nationality
     AND w.team IS NOT DISTINCT FROM e.team
    GROUP BY s.race_year, s.round, e.driver_name, e.driver_nationality, e.team
)
SELECT race_year, round, driver_name, driver_nationality, team, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year, round
                         ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM totals
