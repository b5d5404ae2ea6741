-- The newest results delivery in processed shape (all columns but the load time).
SELECT resultId AS result_id, driverId AS driver_id, constructorId AS constructor_id, number, grid,
       position, positionText AS position_text, positionOrder AS position_order, points, laps, time,
       milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
       fastestLapSpeed AS fastest_lap_speed, 'landed' AS data_source, file_date, raceId AS race_id
FROM results WHERE file_date = (SELECT max(file_date) FROM results)
