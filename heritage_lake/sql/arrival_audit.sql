WITH different AS (
    SELECT sourceFile, count(*) AS n FROM (SELECT DISTINCT * FROM object_arrivals) GROUP BY sourceFile
), files AS (
    SELECT sourceFile, count(*) AS n, count(*) FILTER (WHERE name IS NULL OR trim(name) = '') AS blank_names
    FROM object_arrivals GROUP BY sourceFile
), found AS (
    SELECT sourceFile, id, coalesce(max(modifiedAt), '-infinity') AS newest FROM object_arrivals GROUP BY sourceFile, id
), known AS (
    SELECT id, coalesce(max(modifiedAt), '-infinity') AS latest FROM museum_objects GROUP BY id
), records AS (
    SELECT sourceFile, count(*) FILTER (WHERE latest IS NULL) AS new_records, count(latest) AS known_records,
           count(*) FILTER (WHERE newest <= latest) AS stale_records
    FROM found LEFT JOIN known USING (id) GROUP BY sourceFile
)
SELECT sourceFile, files.n AS rows, files.n - different.n AS repeated_rows, blank_names,
       new_records, known_records, stale_records
FROM files JOIN different USING (sourceFile) JOIN records USING (sourceFile)
