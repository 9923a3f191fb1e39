WITH keyed AS (
    SELECT 'museum_name' AS dimension, museum_name AS value FROM curated_objects
    UNION ALL
    SELECT 'typology_name', typology_name FROM curated_objects
    UNION ALL
    SELECT 'periodStr', periodStr FROM curated_objects
)
SELECT dimension, value, count(*) AS objects FROM keyed
WHERE value IS NOT NULL AND trim(value) <> ''
GROUP BY dimension, value
