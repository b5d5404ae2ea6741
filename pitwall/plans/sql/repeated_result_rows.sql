-- Result ids repeated within one delivery.
SELECT resultId AS result_id, file_date, CAST(count(*) AS BIGINT) AS copies
FROM results WHERE resultId IS NOT NULL GROUP BY resultId, file_date HAVING count(*) >= 2
