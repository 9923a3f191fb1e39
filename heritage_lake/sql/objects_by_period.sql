SELECT periodStr, count(*) AS objects FROM curated_objects
WHERE periodStr IS NOT NULL AND trim(periodStr) <> ''
GROUP BY periodStr
ORDER BY objects DESC, periodStr ASC
LIMIT 30
