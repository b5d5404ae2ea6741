-- Rows per feed in the newest delivery.
WITH newest AS (SELECT (SELECT max(file_date) FROM (SELECT file_date FROM circuits UNION ALL SELECT file_date FROM races UNION ALL SELECT file_date FROM constructors UNION ALL SELECT file_date FROM drivers UNION ALL SELECT file_date FROM results UNION ALL SELECT file_date FROM pit_stops UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM qualifying)) AS d)
SELECT 'circuits' AS feed, CAST(count(*) AS BIGINT) AS rows_loaded FROM circuits WHERE file_date = (SELECT d FROM newest)
UNION ALL SELECT 'races', count(*) FROM races WHERE file_date = (SELECT d FROM newest)
UNION ALL SELECT 'constructors', count(*) FROM constructors WHERE file_date = (SELECT d FROM newest)
UNION ALL SELECT 'drivers', count(*) FROM drivers WHERE file_date = (SELECT d FROM newest)
UNION ALL SELECT 'results', count(*) FROM results WHERE file_date = (SELECT d FROM newest)
UNION ALL SELECT 'pit_stops', count(*) FROM pit_stops WHERE file_date = (SELECT d FROM newest)
UNION ALL SELECT 'lap_times', count(*) FROM lap_times WHERE file_date = (SELECT d FROM newest)
UNION ALL SELECT 'qualifying', count(*) FROM qualifying WHERE file_date = (SELECT d FROM newest)
