-- Per fact feed, races first delivered after the first delivery following the race date.
WITH deliveries AS (
    SELECT file_date FROM circuits UNION SELECT file_date FROM races
    UNION SELECT file_date FROM constructors UNION SELECT file_date FROM drivers
    UNION SELECT file_date FROM results UNION SELECT file_date FROM pit_stops
    UNION SELECT file_date FROM lap_times UNION SELECT file_date FROM qualifying
),
cal AS (
    SELECT raceId, date AS race_date,
           (SELECT min(d.file_date) FROM deliveries d WHERE d.file_date > strftime(r.date, '%Y-%m-%d')) AS due
    FROM races r WHERE file_date = (SELECT max(file_date) FROM races) AND date IS NOT NULL
),
firsts AS (
    SELECT 'results' AS feed, raceId, min(file_date) AS first_file_date FROM results WHERE raceId IS NOT NULL GROUP BY raceId
    UNION ALL SELECT 'pit_stops', raceId, min(file_date) FROM pit_stops GROUP BY raceId
    UNION ALL SELECT 'lap_times', raceId, min(file_date) FROM lap_times GROUP BY raceId
    UNION ALL SELECT 'qualifying', raceId, min(file_date) FROM qualifying GROUP BY raceId
)
SELECT f.feed, f.raceId AS race_id, c.race_date, c.due AS due_file_date, f.first_file_date
FROM firsts f JOIN cal c ON f.raceId = c.raceId
WHERE c.due IS NOT NULL AND f.first_file_date > c.due
