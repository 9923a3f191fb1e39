SELECT count(*) AS rows_limited FROM (SELECT museum_name FROM curated_objects LIMIT 50000)
