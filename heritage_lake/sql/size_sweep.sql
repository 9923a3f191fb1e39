SELECT CAST(l."limit" AS BIGINT) AS "limit", c."rows", least(CAST(l."limit" AS BIGINT), c."rows") AS rows_limited
FROM (VALUES (50000), (100000), (200000)) AS l("limit"),
     (SELECT count(*) AS "rows" FROM curated_objects) AS c
