-- Lap rows of the first delivery from files matching lap_times_split_1*.csv.
SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date
FROM lap_times
WHERE file_date = (SELECT min(file_date) FROM lap_times)
  AND regexp_full_match(source_file, 'lap_times_split_1.*\.csv')
