-- Head-to-head finishing record of team-mates per season and team.
WITH cur AS (
    SELECT * FROM results r
    WHERE r.raceId IS NOT NULL
      AND r.file_date = (SELECT max(x.file_date) FROM results x WHERE x.raceId = r.raceId)
),
entries AS (
    SELECT cal.year AS race_year, cur.raceId, cur.constructorId, cur.driverId,
           min(cur.positionOrder) AS ord
    FROM cur
    JOIN (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)) cal
      ON cur.raceId = cal.raceId
    WHERE cur.driverId IS NOT NULL AND cur.constructorId IS NOT NULL
    GROUP BY cal.year, cur.raceId, cur.constructorId, cur.driverId
)
SELECT a.race_year, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b,
       CAST(count(*) AS BIGINT) AS races,
       CAST(count(*) FILTER (WHERE a.ord < b.ord) AS BIGINT) AS a_ahead,
       CAST(count(*) FILTER (WHERE b.ord < a.ord) AS BIGINT) AS b_ahead
FROM entries a JOIN entries b
  ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
GROUP BY a.race_year, a.constructorId, a.driverId, b.driverId
