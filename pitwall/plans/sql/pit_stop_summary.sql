-- Pit-stop counts and times per race.
WITH latest AS (
    SELECT * FROM pit_stops p
    WHERE p.file_date = (SELECT max(x.file_date) FROM pit_stops x WHERE x.raceId = p.raceId)
),
stops AS (
    SELECT raceId, driverId, stop, min(milliseconds) AS milliseconds
    FROM latest GROUP BY raceId, driverId, stop
)
SELECT raceId AS race_id, CAST(count(*) AS BIGINT) AS stops,
       CAST(count(DISTINCT driverId) AS BIGINT) AS cars, avg(milliseconds) AS mean_ms,
       min(milliseconds) AS fastest_ms, max(milliseconds) AS slowest_ms
FROM stops GROUP BY raceId
