-- Driver attribute changes between consecutive drivers copies, and newcomers.
WITH dates AS (
    SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS prev
    FROM (SELECT DISTINCT file_date FROM drivers)
),
flat AS (
    SELECT driverId, file_date, driverRef, CAST(number AS VARCHAR) AS number, code,
           name.forename AS forename, name.surname AS surname, strftime(dob, '%Y-%m-%d') AS dob,
           nationality, url
    FROM drivers
),
pairs AS (
    SELECT n.*, o.driverId AS old_id, o.driverRef AS o_driverRef, o.number AS o_number, o.code AS o_code,
           o.forename AS o_forename, o.surname AS o_surname, o.dob AS o_dob,
           o.nationality AS o_nationality, o.url AS o_url
    FROM flat n JOIN dates d ON d.file_date = n.file_date AND d.prev IS NOT NULL
    LEFT JOIN flat o ON o.driverId = n.driverId AND o.file_date = d.prev
),
cmp AS (
    SELECT driverId, file_date, 'new' AS col, NULL AS old_value, NULL AS new_value FROM pairs WHERE old_id IS NULL
    UNION ALL SELECT driverId, file_date, 'driverRef', o_driverRef, driverRef FROM pairs WHERE old_id IS NOT NULL AND o_driverRef IS DISTINCT FROM driverRef
    UNION ALL SELECT driverId, file_date, 'number', o_number, number FROM pairs WHERE old_id IS NOT NULL AND o_number IS DISTINCT FROM number
    UNION ALL SELECT driverId, file_date, 'code', o_code, code FROM pairs WHERE old_id IS NOT NULL AND o_code IS DISTINCT FROM code
    UNION ALL SELECT driverId, file_date, 'forename', o_forename, forename FROM pairs WHERE old_id IS NOT NULL AND o_forename IS DISTINCT FROM forename
    UNION ALL SELECT driverId, file_date, 'surname', o_surname, surname FROM pairs WHERE old_id IS NOT NULL AND o_surname IS DISTINCT FROM surname
    UNION ALL SELECT driverId, file_date, 'dob', o_dob, dob FROM pairs WHERE old_id IS NOT NULL AND o_dob IS DISTINCT FROM dob
    UNION ALL SELECT driverId, file_date, 'nationality', o_nationality, nationality FROM pairs WHERE old_id IS NOT NULL AND o_nationality IS DISTINCT FROM nationality
    UNION ALL SELECT driverId, file_date, 'url', o_url, url FROM pairs WHERE old_id IS NOT NULL AND o_url IS DISTINCT FROM url
)
SELECT driverId AS driver_id, file_date, col AS "column", CAST(old_value AS VARCHAR) AS old_value,
       CAST(new_value AS VARCHAR) AS new_value
FROM cmp
