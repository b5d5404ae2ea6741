-- Full names held by several driver ids in the latest drivers copy.
WITH named AS (
    SELECT driverId, name.forename || ' ' || name.surname AS driver_name
    FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)
)
SELECT driver_name, list_sort(list(DISTINCT driverId)) AS ids,
       CAST(count(DISTINCT driverId) AS BIGINT) AS id_count
FROM named WHERE driver_name IS NOT NULL
GROUP BY driver_name HAVING count(DISTINCT driverId) >= 2
