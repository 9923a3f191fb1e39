SELECT museum."name" AS museum_name, count(*) AS objects FROM object_arrivals
WHERE name IS NOT NULL AND trim(CAST(name AS VARCHAR)) <> ''
  AND museum."name" IS NOT NULL AND trim(museum."name") <> ''
GROUP BY museum."name"
