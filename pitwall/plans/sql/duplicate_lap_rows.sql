-- Laps delivered more than once within a delivery, with their files.
SELECT raceId AS race_id, driverId AS driver_id, lap, file_date, CAST(count(*) AS BIGINT) AS copies,
       list_sort(list(DISTINCT source_file)) AS files
FROM lap_times GROUP BY raceId, driverId, lap, file_date HAVING count(*) >= 2
