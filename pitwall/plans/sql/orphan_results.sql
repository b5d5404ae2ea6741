-- Result rows whose references fail against their own delivery's dimension copies.
WITH checked AS (
    SELECT r.resultId AS result_id, r.raceId AS race_id, r.driverId AS driver_id,
           r.constructorId AS constructor_id, r.file_date,
           CASE
             WHEN NOT EXISTS (SELECT 1 FROM races ra WHERE ra.raceId = r.raceId AND ra.file_date = r.file_date)
               THEN 'race'
             WHEN NOT EXISTS (SELECT 1 FROM races ra JOIN circuits c
                                ON c.circuitId = ra.circuitId AND c.file_date = ra.file_date
                              WHERE ra.raceId = r.raceId AND ra.file_date = r.file_date)
               THEN 'circuit'
             WHEN NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = r.driverId AND d.file_date = r.file_date)
               THEN 'driver'
             WHEN NOT EXISTS (SELECT 1 FROM constructors t
                              WHERE t.constructorId = r.constructorId AND t.file_date = r.file_date)
               THEN 'team'
           END AS missing
    FROM results r
)
SELECT * FROM checked WHERE missing IS NOT NULL
