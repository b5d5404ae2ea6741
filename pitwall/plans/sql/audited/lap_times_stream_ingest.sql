-- Processed lap times kept current by the delivery stream (all columns but the load time).
SELECT driverId AS driver_id, lap, position, time, milliseconds, 'landed' AS data_source,
       file_date, raceId AS race_id
FROM lap_times l
WHERE l.file_date = (SELECT max(x.file_date) FROM lap_times x WHERE x.raceId = l.raceId)
