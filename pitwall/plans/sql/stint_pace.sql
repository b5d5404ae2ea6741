-- Mean lap time and drift per lap of every car between its pit stops.
WITH laps AS (
    SELECT raceId, driverId, lap, min(milliseconds) AS ms
    FROM lap_times l
    WHERE l.file_date = (SELECT max(x.file_date) FROM lap_times x WHERE x.raceId = l.raceId)
      AND raceId IN (SELECT raceId FROM pit_stops)
    GROUP BY raceId, driverId, lap
),
stops AS (
    SELECT DISTINCT raceId, driverId, lap
    FROM pit_stops p
    WHERE p.file_date = (SELECT max(x.file_date) FROM pit_stops x WHERE x.raceId = p.raceId) AND lap IS NOT NULL
),
numbered AS (
    SELECT l.raceId, l.driverId, l.lap, l.ms, 1 + count(s.lap) AS stint
    FROM laps l LEFT JOIN stops s ON s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap < l.lap
    WHERE l.ms IS NOT NULL
    GROUP BY l.raceId, l.driverId, l.lap, l.ms
)
SELECT n.raceId AS race_id, n.driverId AS driver_id, CAST(n.stint AS INTEGER) AS stint,
       min(n.lap) AS first_lap, max(n.lap) AS last_lap, count(*) AS laps, avg(n.ms) AS mean_ms,
       CASE WHEN count(*) > 1 THEN regr_slope(n.ms, n.lap) END AS drift_ms
FROM numbered n LEFT JOIN stops s ON s.raceId = n.raceId AND s.driverId = n.driverId AND s.lap = n.lap
WHERE s.lap IS NULL
GROUP BY n.raceId, n.driverId, n.stint
