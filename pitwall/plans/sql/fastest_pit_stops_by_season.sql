-- The three shortest pit stops of every season, ties included.
WITH latest AS (
    SELECT * FROM pit_stops p
    WHERE p.file_date = (SELECT max(x.file_date) FROM pit_stops x WHERE x.raceId = p.raceId)
),
stops AS (
    SELECT raceId, driverId, stop, min(milliseconds) AS milliseconds
    FROM latest GROUP BY raceId, driverId, stop
),
ranked AS (
    SELECT r.year AS race_year, s.raceId AS race_id, s.driverId AS driver_id, s.stop,
           s.milliseconds,
           CAST(rank() OVER (PARTITION BY r.year ORDER BY s.milliseconds) AS INTEGER) AS stop_rank
    FROM stops s
    JOIN (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)) r
      ON s.raceId = r.raceId
    WHERE s.milliseconds IS NOT NULL
)
SELECT * FROM ranked WHERE stop_rank <= 3
