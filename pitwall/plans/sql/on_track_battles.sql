-- All pairs of cars on every lap; laps without a close gap part the battles.
WITH laps AS (
    SELECT raceId, driverId, lap, min(milliseconds) AS ms FROM lap_times l
    WHERE file_date = (SELECT max(file_date) FROM lap_times n WHERE n.raceId = l.raceId)
    GROUP BY ALL
), times AS (
    SELECT a.raceId, a.driverId, a.lap, sum(b.ms) AS race_ms
    FROM laps a JOIN laps b ON b.raceId = a.raceId AND b.driverId = a.driverId AND b.lap BETWEEN 1 AND a.lap
    WHERE a.lap >= 1
    GROUP BY ALL HAVING count(b.ms) = a.lap
), pairs AS (
    SELECT a.raceId, a.driverId AS a, b.driverId AS b, a.lap, abs(a.race_ms - b.race_ms) AS gap, a.race_ms <= b.race_ms AS a_leads,
           a.lap - row_number() OVER (PARTITION BY a.raceId, a.driverId, b.driverId ORDER BY a.lap) AS run
    FROM times a JOIN times b ON a.raceId = b.raceId AND a.lap = b.lap AND a.driverId < b.driverId
    WHERE abs(a.race_ms - b.race_ms) <= 1000
), marked AS (
    SELECT *, a_leads <> lag(a_leads) OVER (PARTITION BY raceId, a, b, run ORDER BY lap) AS swapped FROM pairs
)
SELECT raceId AS race_id, a AS driver_a, b AS driver_b, min(lap) AS first_lap, max(lap) AS last_lap,
       min(gap) AS min_gap_ms, count(*) FILTER (WHERE swapped) AS swaps
FROM marked GROUP BY raceId, a, b, run HAVING count(*) >= 3
