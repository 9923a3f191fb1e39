SELECT museum_code, count(*) AS objects FROM curated_objects
GROUP BY museum_code
ORDER BY objects DESC, museum_code ASC NULLS LAST
LIMIT 20
