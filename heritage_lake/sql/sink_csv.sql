SELECT museum_name, count(*) AS objects FROM curated_objects
WHERE museum_name IS NOT NULL AND trim(museum_name) <> ''
GROUP BY museum_name
ORDER BY objects DESC, museum_name ASC
LIMIT 20
