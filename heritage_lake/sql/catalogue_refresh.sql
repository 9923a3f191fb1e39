WITH curated AS (
    SELECT museum."name" AS museum_name, typology."name" AS typology_name, periodStr FROM museum_objects
    WHERE name IS NOT NULL AND trim(CAST(name AS VARCHAR)) <> ''
), keyed AS (
    SELECT 'museum_name' AS dimension, museum_name AS value FROM curated
    UNION ALL
    SELECT 'typology_name', typology_name FROM curated
    UNION ALL
    SELECT 'periodStr', periodStr FROM curated
), counted AS (
    SELECT dimension, value, count(*) AS objects FROM keyed
    WHERE value IS NOT NULL AND trim(value) <> ''
    GROUP BY dimension, value
), ranked AS (
    SELECT dimension, value, objects,
           CAST(row_number() OVER (PARTITION BY dimension ORDER BY objects DESC, value ASC) AS INTEGER) AS "rank"
    FROM counted
)
SELECT dimension, value, objects, "rank" FROM ranked
WHERE "rank" <= CASE dimension WHEN 'periodStr' THEN 30 ELSE 20 END
