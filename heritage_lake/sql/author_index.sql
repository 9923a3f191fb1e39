SELECT author, count(DISTINCT id) AS objects, count(DISTINCT museum_code) AS museums,
       min(startDate) AS earliest, max(finishDate) AS latest
FROM (SELECT id, museum_code, startDate, finishDate, unnest(authors) AS author FROM curated_objects)
WHERE trim(author) <> '' GROUP BY author
