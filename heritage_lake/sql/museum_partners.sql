WITH makers AS (
    SELECT DISTINCT museum_code, maker FROM (SELECT museum_code, unnest(authors) AS maker FROM curated_objects)
    WHERE museum_code IS NOT NULL AND regexp_matches(maker, '[^\p{Zs}]')),
shared AS (SELECT a.museum_code, b.museum_code AS partner_code, count(*) AS shared_makers
           FROM makers AS a JOIN makers AS b ON a.maker = b.maker AND a.museum_code <> b.museum_code GROUP BY ALL)
SELECT museum_code, row_number() OVER (PARTITION BY museum_code ORDER BY shared_makers DESC, partner_code)::INTEGER AS rank,
       partner_code, shared_makers FROM shared QUALIFY rank <= 20
