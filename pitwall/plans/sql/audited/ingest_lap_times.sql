-- The newest lap-time delivery in processed shape (all columns but the load time).
SELECT driverId AS driver_id, lap, position, time, milliseconds, 'landed' AS data_source,
       file_date, raceId AS race_id
FROM lap_times WHERE file_date = (SELECT max(file_date) FROM lap_times)
