SELECT id, name FROM museum_objects
WHERE name IS NULL OR trim(CAST(name AS VARCHAR)) = ''
