WITH measured AS (
    SELECT id, typology_code, 'width' AS measure, dim_unit AS unit, width AS value FROM curated_objects
    UNION SELECT id, typology_code, 'length', dim_unit, length FROM curated_objects
    UNION SELECT id, typology_code, 'height', dim_unit, height FROM curated_objects
    UNION SELECT id, typology_code, 'weight', weightUnit, weight FROM curated_objects),
known AS (SELECT * FROM measured WHERE value IS NOT NULL AND NOT isnan(value)),
places AS (SELECT typology_code, measure, unit, value,
                  row_number() OVER (PARTITION BY typology_code, measure, unit ORDER BY value) AS place,
                  count(*) OVER (PARTITION BY typology_code, measure, unit) AS positive FROM known WHERE value > 0),
medians AS (SELECT typology_code, measure, unit, min(value) AS median FROM places WHERE 2 * place >= positive GROUP BY ALL)
SELECT id, k.typology_code, k.measure, k.unit, value, median FROM known AS k
LEFT JOIN medians AS m ON k.measure = m.measure AND k.typology_code IS NOT DISTINCT FROM m.typology_code AND k.unit IS NOT DISTINCT FROM m.unit
WHERE value <= 0 OR value > 100 * median OR value < median / 100
