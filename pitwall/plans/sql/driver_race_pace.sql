-- Lap count, mean and best lap per driver and race.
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
SELECT raceId AS race_id, driverId AS driver_id, CAST(count(*) AS BIGINT) AS laps,
       avg(milliseconds) AS avg_lap_ms, min(milliseconds) AS best_lap_ms,
       CAST(arg_min(lap, CAST(milliseconds AS BIGINT) * 100000 + lap) AS INTEGER) AS best_lap
FROM laps GROUP BY raceId, driverId
