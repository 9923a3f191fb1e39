SELECT count(*) AS "rows" FROM curated_objects LIMIT 50000
