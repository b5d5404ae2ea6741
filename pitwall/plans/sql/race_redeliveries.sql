-- Races whose results came in two or more deliveries.
WITH per AS (
    SELECT raceId, file_date, count(*) AS n FROM results WHERE raceId IS NOT NULL GROUP BY raceId, file_date
)
SELECT raceId AS race_id, CAST(count(*) AS BIGINT) AS deliveries,
       min(file_date) AS first_file_date, max(file_date) AS last_file_date,
       CAST(arg_min(n, file_date) AS BIGINT) AS rows_first, CAST(arg_max(n, file_date) AS BIGINT) AS rows_last
FROM per GROUP BY raceId HAVING count(*) >= 2
