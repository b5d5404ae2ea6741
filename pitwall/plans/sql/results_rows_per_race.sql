-- Processed result rows per race after every delivery, with the delivery they came from.
WITH cur AS (
    SELECT * FROM results r
    WHERE r.file_date = (SELECT max(x.file_date) FROM results x WHERE x.raceId IS NOT DISTINCT FROM r.raceId)
)
SELECT raceId AS race_id, CAST(count(*) AS BIGINT) AS row_count, max(file_date) AS file_date
FROM cur GROUP BY raceId
