-- The newest constructors delivery in processed shape (all columns but the load time).
SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality,
       'landed' AS data_source, file_date
FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)
