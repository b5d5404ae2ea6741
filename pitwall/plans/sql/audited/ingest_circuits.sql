-- The newest circuits delivery in processed shape (all columns but the load time).
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country, lat AS latitude,
       lng AS longitude, alt AS altitude, 'landed' AS data_source, file_date
FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)
