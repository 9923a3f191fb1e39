SELECT
    count(*) AS rows_raw,
    count(*) FILTER (WHERE name IS NOT NULL AND trim(CAST(name AS VARCHAR)) <> '') AS rows_clean,
    least(200000, count(*) FILTER (WHERE name IS NOT NULL AND trim(CAST(name AS VARCHAR)) <> '')) AS rows_written
FROM museum_objects
