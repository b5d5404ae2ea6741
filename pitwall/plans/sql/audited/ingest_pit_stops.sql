-- The newest pit-stop delivery in processed shape (all columns but the load time).
SELECT driverId AS driver_id, stop, lap, time, duration, milliseconds, 'landed' AS data_source,
       file_date, raceId AS race_id
FROM pit_stops WHERE file_date = (SELECT max(file_date) FROM pit_stops)
