-- Every driver and lap holding its race's fastest lap time.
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
SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds, time
FROM laps l
WHERE milliseconds = (SELECT min(milliseconds) FROM laps k WHERE k.raceId = l.raceId)
