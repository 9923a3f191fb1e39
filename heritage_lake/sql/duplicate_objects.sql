WITH RECURSIVE texts AS (
    SELECT DISTINCT id, museum.code AS code,
           [nullif(regexp_replace(lower(nfc_normalize(t)), '[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), '')
            FOR t IN [name, description, invNumber, gikNumber]] AS t
    FROM museum_objects WHERE museum.code IS NOT NULL),
pairs AS (SELECT id, code, i, j, t[i] AS x, t[j] AS y FROM texts, range(1, 5) AS a(i), range(1, 5) AS b(j)
          WHERE i < j AND t[i] IS NOT NULL AND t[j] IS NOT NULL),
links AS (SELECT DISTINCT p.id AS a, q.id AS b FROM pairs AS p JOIN pairs AS q USING (code, i, j, x, y) WHERE p.id <> q.id),
reached AS (SELECT a AS id, b AS other FROM links UNION SELECT id, b FROM reached JOIN links ON other = a)
SELECT id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reached GROUP BY id
