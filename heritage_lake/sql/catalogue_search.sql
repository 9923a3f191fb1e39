WITH queries AS (SELECT unnest(['портрет женщины в костюме', 'серебряная монета', 'чайник расписной', 'вид улицы города',
                                'надпись на обороте чернилами']) AS query),
asked AS (SELECT DISTINCT query, unnest(regexp_extract_all(lower(nfc_normalize(query)), '[\p{L}\p{M}\p{N}]+')) AS word FROM queries),
texts AS (SELECT DISTINCT id, name, description FROM curated_objects),
numbered AS (SELECT row_number() OVER () AS n, id, regexp_extract_all(
    lower(nfc_normalize(coalesce(name, '') || ' ' || coalesce(description, ''))), '[\p{L}\p{M}\p{N}]+') AS words FROM texts),
size AS (SELECT count(*) AS texts, avg(len(words)) AS mean FROM numbered),
found AS (SELECT n, id, len(words) AS length, word, count(*) AS times FROM (SELECT *, unnest(words) AS word FROM numbered)
          WHERE word IN (SELECT word FROM asked) GROUP BY ALL),
rarity AS (SELECT word, ln(1 + (texts - count(*) + 0.5) / (count(*) + 0.5)) AS weight FROM found, size GROUP BY word, texts),
scores AS (SELECT query, n, id, round(sum(weight * 2.2 * times / (times + 1.2 * (0.25 + 0.75 * length / mean))), 6) AS score
           FROM found JOIN rarity USING (word) JOIN asked USING (word), size GROUP BY query, n, id),
best AS (SELECT query, id, max(score) AS score FROM scores GROUP BY query, id)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY score DESC, id)::INTEGER AS rank, id, score FROM best QUALIFY rank <= 20
