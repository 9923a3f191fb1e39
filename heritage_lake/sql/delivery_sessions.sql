WITH steps AS (
    SELECT museum.code AS museum_code, arrivedAt, id, sourceFile,
           coalesce(arrivedAt - lag(arrivedAt) OVER (PARTITION BY museum.code ORDER BY arrivedAt) >= INTERVAL 1 HOUR, true) AS begins
    FROM object_arrivals),
numbered AS (SELECT *, sum(begins::INTEGER) OVER (PARTITION BY museum_code ORDER BY arrivedAt RANGE UNBOUNDED PRECEDING) AS session FROM steps)
SELECT museum_code, min(arrivedAt) AS started, max(arrivedAt) AS ended, count(*) AS rows,
       count(DISTINCT id) AS records, count(DISTINCT sourceFile) AS files
FROM numbered GROUP BY museum_code, session
