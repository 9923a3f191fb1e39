SELECT typology_name, count(*) AS objects FROM curated_objects
WHERE typology_name IS NOT NULL AND trim(typology_name) <> ''
GROUP BY typology_name
ORDER BY objects DESC, typology_name ASC
LIMIT 20
