SELECT count(*) AS "rows" FROM museum_objects
WHERE name IS NOT NULL AND trim(CAST(name AS VARCHAR)) <> ''
