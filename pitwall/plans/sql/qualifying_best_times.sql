-- Best valid session time (m:ss.fff) per current qualifying row; later session on ties.
WITH cur AS (
    SELECT * FROM qualifying q
    WHERE q.file_date = (SELECT max(x.file_date) FROM qualifying x WHERE x.raceId IS NOT DISTINCT FROM q.raceId)
),
parsed AS (
    SELECT qualifyId, raceId, driverId,
           CASE WHEN regexp_full_match(q1, '[0-9]+:[0-5][0-9]\.[0-9]{3}')
                THEN CAST(split_part(q1, ':', 1) AS BIGINT) * 60000
                     + CAST(replace(split_part(q1, ':', 2), '.', '') AS BIGINT) END AS t1,
           CASE WHEN regexp_full_match(q2, '[0-9]+:[0-5][0-9]\.[0-9]{3}')
                THEN CAST(split_part(q2, ':', 1) AS BIGINT) * 60000
                     + CAST(replace(split_part(q2, ':', 2), '.', '') AS BIGINT) END AS t2,
           CASE WHEN regexp_full_match(q3, '[0-9]+:[0-5][0-9]\.[0-9]{3}')
                THEN CAST(split_part(q3, ':', 1) AS BIGINT) * 60000
                     + CAST(replace(split_part(q3, ':', 2), '.', '') AS BIGINT) END AS t3
    FROM cur
),
best AS (SELECT *, least(t1, t2, t3) AS b FROM parsed)
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
       CAST(b AS INTEGER) AS best_ms,
       CASE WHEN t3 = b THEN 'q3' WHEN t2 = b THEN 'q2' WHEN t1 = b THEN 'q1' END AS best_session
FROM best
