-- Starts and unclassified finishes per team and season (current results, latest names).
WITH cur AS (
    SELECT * FROM results r
    WHERE r.raceId IS NOT NULL
      AND r.file_date = (SELECT max(x.file_date) FROM results x WHERE x.raceId = r.raceId)
)
SELECT ra.year AS race_year, c.constructorId AS constructor_id, co.name AS team,
       CAST(count(*) AS BIGINT) AS starts,
       CAST(count(*) FILTER (WHERE c.position IS NULL) AS BIGINT) AS unclassified,
       count(*) FILTER (WHERE c.position IS NULL) / count(*) AS unclassified_share
FROM cur c
JOIN (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)) ra ON c.raceId = ra.raceId
JOIN (SELECT * FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)) co
  ON c.constructorId = co.constructorId
GROUP BY ra.year, c.constructorId, co.name
