-- Finishing positions of cars grouped by how many stops they made, per race.
WITH stops AS (
    SELECT raceId, driverId, count(*) AS n
    FROM (SELECT DISTINCT raceId, driverId, stop FROM pit_stops p
          WHERE p.file_date = (SELECT max(x.file_date) FROM pit_stops x WHERE x.raceId = p.raceId))
    GROUP BY raceId, driverId
),
cars AS (
    SELECT raceId, driverId, min(position) AS finish FROM results r
    WHERE r.raceId IS NOT NULL AND r.driverId IS NOT NULL
      AND r.file_date = (SELECT max(x.file_date) FROM results x WHERE x.raceId = r.raceId)
    GROUP BY raceId, driverId
)
SELECT c.raceId AS race_id, CAST(coalesce(s.n, 0) AS BIGINT) AS stops, CAST(count(*) AS BIGINT) AS cars,
       CAST(count(c.finish) AS BIGINT) AS classified, min(c.finish) AS best_finish,
       avg(c.finish) AS avg_finish
FROM cars c LEFT JOIN stops s ON s.raceId = c.raceId AND s.driverId = c.driverId
GROUP BY c.raceId, coalesce(s.n, 0)
