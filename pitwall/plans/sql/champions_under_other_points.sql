-- Every result of a season scored by every season's scale.
WITH current_results AS (
    SELECT DISTINCT r.*, c.year AS season FROM results r JOIN races c ON c.raceId = r.raceId
    WHERE r.position IS NOT NULL AND c.year IS NOT NULL AND c.file_date = (SELECT max(file_date) FROM races)
      AND r.file_date = (SELECT max(n.file_date) FROM results n WHERE n.raceId = r.raceId)
), seasons AS (SELECT DISTINCT season FROM current_results),
scales AS (
    SELECT season, position, points FROM current_results WHERE points IS NOT NULL GROUP BY season, position, points
    QUALIFY row_number() OVER (PARTITION BY season, position ORDER BY count(*) DESC, points DESC) = 1
), totals AS (
    SELECT r.season, s.season AS scale, r.driverId, sum(coalesce(p.points, 0)::DOUBLE) AS total, count(*) FILTER (WHERE r.position = 1) AS wins
    FROM current_results r CROSS JOIN seasons s LEFT JOIN scales p ON p.season = s.season AND p.position = r.position
    WHERE r.driverId IS NOT NULL GROUP BY ALL
), champions AS (
    SELECT * FROM totals WHERE total > 0 QUALIFY rank() OVER (PARTITION BY season, scale ORDER BY total DESC, wins DESC) = 1
)
SELECT c.season AS race_year, c.scale AS scale_year, c.driverId AS driver_id, c.total AS total_points,
       NOT EXISTS (SELECT 1 FROM champions o WHERE o.season = c.season AND o.scale = c.season AND o.driverId = c.driverId) AS changed
FROM champions c
