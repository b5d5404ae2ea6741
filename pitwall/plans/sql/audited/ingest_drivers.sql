-- The newest drivers delivery in processed shape (all columns but the load time).
SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
       name.forename || ' ' || name.surname AS name, dob, nationality, 'landed' AS data_source, file_date
FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)
