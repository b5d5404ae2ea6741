-- Every current top-ten finish with season, latest names and 11 - position.
WITH latest_results AS (
    SELECT * FROM results r
    WHERE r.raceId IS NOT NULL
      AND r.file_date = (SELECT max(x.file_date) FROM results x WHERE x.raceId = r.raceId)
),
scored AS (
    SELECT ra.year AS race_year, co.name AS team_name,
           d.name.forename || ' ' || d.name.surname AS driver_name,
           r.position, r.points, CAST(11 - r.position AS INTEGER) AS calculated_points
    FROM latest_results r
    JOIN (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)) ra
      ON r.raceId = ra.raceId
    JOIN (SELECT * FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)) d
      ON r.driverId = d.driverId
    JOIN (SELECT * FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)) co
      ON r.constructorId = co.constructorId
    WHERE r.position <= 10
)
SELECT * FROM scored
