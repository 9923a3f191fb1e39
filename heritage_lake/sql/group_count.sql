SELECT museum_name, count(*) AS objects FROM curated_objects
GROUP BY museum_name
