WITH names AS (
    SELECT 'usual' AS kind, museum_code, id, trim(regexp_replace(museum_name, '\p{Zs}+', ' ', 'g'), ' ') AS name FROM curated_objects
    UNION ALL
    SELECT 'legal', museum_code, id, trim(regexp_replace(museum_name, '\p{Zs}+', ' ', 'g'), ' ') FROM official_objects),
held AS (SELECT kind, museum_code, name, count(DISTINCT id) AS records FROM names
         WHERE name <> '' AND museum_code IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY kind, museum_code ORDER BY records DESC, name) AS place FROM held),
usual AS (SELECT museum_code, name FROM ranked WHERE place = 1 AND kind = 'usual'),
legal AS (SELECT museum_code, name AS legal_name FROM ranked WHERE place = 1 AND kind = 'legal'),
objects AS (SELECT museum_code, count(DISTINCT id) AS objects FROM curated_objects GROUP BY museum_code)
SELECT museum_code, name, legal_name, coalesce(objects, 0) AS objects,
       coalesce((SELECT count(*) - 1 FROM usual AS other WHERE other.name = usual.name HAVING count(*) > 0), 0) AS namesakes
FROM (SELECT DISTINCT museum_code FROM names WHERE museum_code IS NOT NULL)
LEFT JOIN usual USING (museum_code) LEFT JOIN legal USING (museum_code) LEFT JOIN objects USING (museum_code)
