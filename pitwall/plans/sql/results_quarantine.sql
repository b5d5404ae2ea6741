-- Rows of the first results delivery that break a load rule, with the first rule broken.
WITH tagged AS (
    SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
           constructorId AS constructor_id, points, file_date,
           CASE WHEN resultId IS NULL OR raceId IS NULL OR driverId IS NULL OR constructorId IS NULL
                  THEN 'null key'
                WHEN positionOrder IS NULL OR positionOrder < 1 THEN 'bad order'
                WHEN points IS NULL OR points < 0 THEN 'bad points'
           END AS rule
    FROM results WHERE file_date = (SELECT min(file_date) FROM results)
)
SELECT * FROM tagged WHERE rule IS NOT NULL
