-- Driver standings of the seasons the newest results delivery touches, over every delivery up to it.
WITH bound AS (SELECT max(file_date) AS d FROM results),
joined AS (
    SELECT ra.year AS race_year, d.name.forename || ' ' || d.name.surname AS driver_name,
           d.nationality AS driver_nationality, co.name AS team, r.points, r.position,
           r.file_date, ra.raceId AS race_id
    FROM results r
    JOIN races ra ON r.raceId = ra.raceId AND ra.file_date = r.file_date
    JOIN circuits ci ON ra.circuitId = ci.circuitId AND ci.file_date = r.file_date
    JOIN drivers d ON r.driverId = d.driverId AND d.file_date = r.file_date
    JOIN constructors co ON r.constructorId = co.constructorId AND co.file_date = r.file_date
    WHERE r.file_date <= (SELECT d FROM bound)
),
current_results AS (
    SELECT * FROM joined j WHERE j.file_date = (SELECT max(k.file_date) FROM joined k WHERE k.race_id = j.race_id)
),
touched AS (SELECT DISTINCT race_year FROM joined WHERE file_date = (SELECT d FROM bound))
SELECT driver_name, driver_nationality, team, CAST(sum(points) AS DOUBLE) AS total_points,
       CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins,
       CAST(rank() OVER (PARTITION BY race_year
                         ORDER BY sum(points) DESC NULLS LAST,
                                  count(*) FILTER (WHERE position = 1) DESC) AS INTEGER) AS rank,
       race_year
FROM current_results
WHERE race_year IN (SELECT race_year FROM touched)
GROUP BY race_year, driver_name, driver_nationality, team
