-- Lap count and the laps at ranks ceil(0.5 n) and ceil(0.9 n) of every race.
WITH latest AS (
    SELECT * FROM lap_times l
    WHERE l.file_date = (SELECT max(x.file_date) FROM lap_times x WHERE x.raceId = l.raceId)
),
laps AS (
    SELECT raceId, driverId, lap, min(milliseconds) AS ms
    FROM latest WHERE milliseconds IS NOT NULL GROUP BY raceId, driverId, lap
),
ordered AS (
    SELECT raceId, ms, row_number() OVER (PARTITION BY raceId ORDER BY ms) AS rn,
           count(*) OVER (PARTITION BY raceId) AS n
    FROM laps
)
SELECT raceId AS race_id, CAST(max(n) AS BIGINT) AS laps,
       CAST(max(ms) FILTER (WHERE rn = ceil(0.5 * n)) AS INTEGER) AS p50_ms,
       CAST(max(ms) FILTER (WHERE rn = ceil(0.9 * n)) AS INTEGER) AS p90_ms
FROM ordered GROUP BY raceId
