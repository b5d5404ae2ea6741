-- Laps and races led per driver and season.
WITH latest AS (
    SELECT * FROM lap_times l
    WHERE l.file_date = (SELECT max(x.file_date) FROM lap_times x WHERE x.raceId = l.raceId)
),
laps AS (
    SELECT raceId, driverId, lap, min(position) AS position, min(milliseconds) AS milliseconds,
           min(time) AS time
    FROM latest WHERE position IS NOT NULL AND milliseconds IS NOT NULL
    GROUP BY raceId, driverId, lap
)
SELECT r.year AS race_year, l.driverId AS driver_id, CAST(count(*) AS BIGINT) AS laps_led,
       CAST(count(DISTINCT l.raceId) AS BIGINT) AS races_led
FROM laps l
JOIN (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)) r
  ON l.raceId = r.raceId
WHERE l.position = 1
GROUP BY r.year, l.driverId
