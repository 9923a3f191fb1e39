SELECT
    id,
    museum."name" AS museum_name,
    museum.code AS museum_code,
    typology."name" AS typology_name,
    typology.code AS typology_code,
    typology.obsolete AS typology_obsolete,
    dimUnit."name" AS dim_unit
FROM museum_objects
