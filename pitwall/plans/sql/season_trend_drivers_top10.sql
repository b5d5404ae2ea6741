-- Season-by-season figures for the all-time top 10 by mean score (ties included).
WITH latest_results AS (
    SELECT * FROM results r
    WHERE r.raceId IS NOT NULL
      AND r.file_date = (SELECT max(x.file_date) FROM results x WHERE x.raceId = r.raceId)
),
scored AS (
    SELECT ra.year AS race_year, co.name AS team_name,
           d.name.forename || ' ' || d.name.surname AS driver_name,
           r.position, r.points, CAST(11 - r.position AS INTEGER) AS calculated_points
    FROM latest_results r
    JOIN (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)) ra
      ON r.raceId = ra.raceId
    JOIN (SELECT * FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)) d
      ON r.driverId = d.driverId
    JOIN (SELECT * FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)) co
      ON r.constructorId = co.constructorId
    WHERE r.position <= 10
),
kept AS (
    SELECT driver_name, avg(calculated_points) AS avg_points
    FROM scored GROUP BY driver_name HAVING count(*) >= 50
),
leaders AS (
    SELECT driver_name FROM (SELECT driver_name, rank() OVER (ORDER BY avg_points DESC) AS rk FROM kept) WHERE rk <= 10
)
SELECT s.race_year, s.driver_name, CAST(count(*) AS BIGINT) AS total_races,
       CAST(sum(s.calculated_points) AS BIGINT) AS total_points,
       avg(s.calculated_points) AS avg_points
FROM scored s
WHERE EXISTS (SELECT 1 FROM leaders l WHERE l.driver_name IS NOT DISTINCT FROM s.driver_name)
GROUP BY s.race_year, s.driver_name
ORDER BY s.race_year, avg_points DESC
