-- The newest races delivery in processed shape (all columns but the load time).
SELECT raceId AS race_id, round, circuitId AS circuit_id, name,
       CASE WHEN regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS race_timestamp,
       'landed' AS data_source, file_date, year AS race_year
FROM races WHERE file_date = (SELECT max(file_date) FROM races)
