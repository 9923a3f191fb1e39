SELECT museum.code AS museum_code, count(*) AS rows, count(DISTINCT id) AS records,
       count(DISTINCT CASE WHEN trim(museum.name) <> '' THEN museum.name END) AS museum_names,
       count(*) FILTER (WHERE name IS NULL OR trim(name) = '') AS blank_names,
       count(*) FILTER (WHERE startDate IS NULL AND finishDate IS NULL) AS undated,
       count(*) FILTER (WHERE finishDate < startDate) AS reversed_dates
FROM museum_objects GROUP BY museum.code
