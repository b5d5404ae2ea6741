-- Rows of every feed in every delivery.
SELECT 'circuits' AS feed, file_date, CAST(count(*) AS BIGINT) AS row_count FROM circuits GROUP BY file_date
UNION ALL SELECT 'races', file_date, count(*) FROM races GROUP BY file_date
UNION ALL SELECT 'constructors', file_date, count(*) FROM constructors GROUP BY file_date
UNION ALL SELECT 'drivers', file_date, count(*) FROM drivers GROUP BY file_date
UNION ALL SELECT 'results', file_date, count(*) FROM results GROUP BY file_date
UNION ALL SELECT 'pit_stops', file_date, count(*) FROM pit_stops GROUP BY file_date
UNION ALL SELECT 'lap_times', file_date, count(*) FROM lap_times GROUP BY file_date
UNION ALL SELECT 'qualifying', file_date, count(*) FROM qualifying GROUP BY file_date
