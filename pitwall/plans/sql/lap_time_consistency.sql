-- Spread of each driver's lap times per race, without the laps on which the car stopped.
WITH laps AS (
    SELECT raceId, driverId, lap, min(milliseconds) AS ms
    FROM lap_times l
    WHERE l.file_date = (SELECT max(x.file_date) FROM lap_times x WHERE x.raceId = l.raceId)
    GROUP BY raceId, driverId, lap
),
stops AS (
    SELECT DISTINCT raceId, driverId, lap
    FROM pit_stops p
    WHERE p.file_date = (SELECT max(x.file_date) FROM pit_stops x WHERE x.raceId = p.raceId)
)
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps, stddev_samp(ms) AS stddev_ms
FROM laps l
WHERE ms IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stops s WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap = l.lap)
GROUP BY raceId, driverId
