-- Races of the latest calendar without a start timestamp, and why.
WITH cal AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
tagged AS (
    SELECT raceId AS race_id, year, date, time,
           CASE WHEN date IS NULL THEN 'date'
                WHEN time IS NULL OR time = chr(92) || 'N' OR time = '' THEN 'no time'
                WHEN NOT regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  OR try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S') IS NULL
                  THEN 'bad time'
           END AS reason
    FROM cal
)
SELECT * FROM tagged WHERE reason IS NOT NULL
