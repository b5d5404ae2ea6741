-- Races hosted, season span and distinct winners per circuit of the latest copy.
WITH circ AS (SELECT * FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)),
cal AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
cur AS (
    SELECT * FROM results r
    WHERE r.raceId IS NOT NULL
      AND r.file_date = (SELECT max(x.file_date) FROM results x WHERE x.raceId = r.raceId)
),
hosted AS (
    SELECT circuitId, count(*) AS races, min(year) AS first_year, max(year) AS last_year
    FROM cal GROUP BY circuitId
),
won AS (
    SELECT cal.circuitId, count(DISTINCT cur.driverId) AS winners
    FROM cur JOIN cal ON cur.raceId = cal.raceId WHERE cur.position = 1 GROUP BY cal.circuitId
)
SELECT c.circuitId AS circuit_id, c.name, CAST(coalesce(h.races, 0) AS BIGINT) AS races,
       h.first_year, h.last_year, CAST(coalesce(w.winners, 0) AS BIGINT) AS winners
FROM circ c LEFT JOIN hosted h ON h.circuitId = c.circuitId
LEFT JOIN won w ON w.circuitId = c.circuitId
