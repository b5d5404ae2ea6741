-- Cars on which lap times, pit stops or qualifying disagree with the results of the same race.
WITH finished AS (
    SELECT raceId, driverId, max(laps) AS result_laps
    FROM results r
    WHERE r.file_date = (SELECT max(x.file_date) FROM results x WHERE x.raceId = r.raceId) AND driverId IS NOT NULL
    GROUP BY raceId, driverId
),
seen AS (
    SELECT 'lap_times' AS feed, raceId, driverId, count(DISTINCT lap) AS feed_laps
    FROM lap_times l
    WHERE l.file_date = (SELECT max(x.file_date) FROM lap_times x WHERE x.raceId = l.raceId)
    GROUP BY raceId, driverId
    UNION ALL
    SELECT DISTINCT 'pit_stops', raceId, driverId, NULL::BIGINT
    FROM pit_stops p
    WHERE p.file_date = (SELECT max(x.file_date) FROM pit_stops x WHERE x.raceId = p.raceId)
    UNION ALL
    SELECT DISTINCT 'qualifying', raceId, driverId, NULL::BIGINT
    FROM qualifying q
    WHERE q.file_date = (SELECT max(x.file_date) FROM qualifying x WHERE x.raceId = q.raceId)
)
SELECT s.feed, s.raceId AS race_id, s.driverId AS driver_id,
       CASE WHEN f.raceId IS NULL THEN 'no result' ELSE 'lap count' END AS problem, f.result_laps, s.feed_laps
FROM seen s LEFT JOIN finished f ON f.raceId = s.raceId AND f.driverId = s.driverId
WHERE s.driverId IS NOT NULL AND s.raceId IN (SELECT raceId FROM results)
  AND (f.raceId IS NULL OR s.feed_laps <> f.result_laps)
UNION ALL
SELECT 'lap_times', f.raceId, f.driverId, 'no laps', f.result_laps, 0
FROM finished f
WHERE f.result_laps >= 1 AND f.raceId IN (SELECT raceId FROM lap_times)
  AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.feed = 'lap_times' AND s.raceId = f.raceId AND s.driverId = f.driverId)
