-- Places gained from qualifying to finish per driver and season.
WITH q AS (
    SELECT raceId, driverId, min(position) AS quali_position FROM qualifying t
    WHERE t.file_date = (SELECT max(x.file_date) FROM qualifying x WHERE x.raceId = t.raceId)
      AND position IS NOT NULL AND driverId IS NOT NULL
    GROUP BY raceId, driverId
),
f AS (
    SELECT raceId, driverId, min(position) AS finish_position FROM results t
    WHERE t.raceId IS NOT NULL
      AND t.file_date = (SELECT max(x.file_date) FROM results x WHERE x.raceId = t.raceId)
      AND position IS NOT NULL AND driverId IS NOT NULL
    GROUP BY raceId, driverId
)
SELECT ra.year AS race_year, q.driverId AS driver_id, CAST(count(*) AS BIGINT) AS races,
       avg(q.quali_position - f.finish_position) AS avg_gain,
       CAST(max(q.quali_position - f.finish_position) AS INTEGER) AS best_gain,
       CAST(min(q.quali_position - f.finish_position) AS INTEGER) AS worst_gain
FROM q JOIN f ON q.raceId = f.raceId AND q.driverId = f.driverId
JOIN (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)) ra ON q.raceId = ra.raceId
GROUP BY ra.year, q.driverId
