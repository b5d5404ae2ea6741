-- Every start compared with all earlier ones of the same driver.
WITH sent AS (
    SELECT DISTINCT * FROM results r
    WHERE driverId IS NOT NULL
      AND file_date = (SELECT max(file_date) FROM results n WHERE n.raceId IS NOT DISTINCT FROM r.raceId)
), starts AS (
    SELECT s.raceId, s.driverId, c.date, c.circuitId, min(s.position) AS position, coalesce(sum(s.points::DOUBLE), 0) AS points
    FROM sent s JOIN races c ON c.raceId = s.raceId
    WHERE c.file_date = (SELECT max(file_date) FROM races) AND c.date IS NOT NULL
    GROUP BY ALL
)
SELECT s.raceId AS race_id, s.driverId AS driver_id, s.date AS race_date,
       count(e.raceId) AS earlier_starts,
       count(*) FILTER (WHERE e.position = 1) AS earlier_wins,
       coalesce(sum(e.points) FILTER (WHERE s.date - e.date <= 365), 0) AS form_points,
       min(s.date - e.date) AS days_since_last,
       min(e.position) FILTER (WHERE e.circuitId = s.circuitId) AS best_at_circuit
FROM starts s LEFT JOIN starts e ON e.driverId = s.driverId AND e.date < s.date
GROUP BY ALL
