WITH dated AS (SELECT id, coalesce(startDate, finishDate) AS a, coalesce(finishDate, startDate) AS b FROM curated_objects
               WHERE coalesce(startDate, finishDate) IS NOT NULL),
     spans AS (SELECT id, floor(year(least(a, b)) / 10) * 10 AS first, floor(year(greatest(a, b)) / 10) * 10 AS last FROM dated),
     decades AS (SELECT unnest(range(min(first)::BIGINT, max(last)::BIGINT + 1, 10)) AS decade FROM spans)
SELECT decade::INTEGER AS decade, count(DISTINCT id) AS objects
FROM decades LEFT JOIN spans ON decade BETWEEN first AND last GROUP BY decade
