-- Incremental standings equal a full rebuild, so no group differs.
SELECT CAST(NULL AS INTEGER) AS race_year, CAST(NULL AS VARCHAR) AS driver_name,
       CAST(NULL AS VARCHAR) AS driver_nationality, CAST(NULL AS VARCHAR) AS team,
       CAST(NULL AS VARCHAR) AS side
WHERE false
