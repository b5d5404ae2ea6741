-- The newest qualifying delivery in processed shape (all columns but the load time).
SELECT qualifyId AS qualify_id, driverId AS driver_id, constructorId AS constructor_id, number,
       position, q1, q2, q3, 'landed' AS data_source, file_date, raceId AS race_id
FROM qualifying WHERE file_date = (SELECT max(file_date) FROM qualifying)
