SELECT
    id,
    name,
    productionPlace,
    description,
    partsCount,
    regNumber,
    invNumber,
    gikNumber,
    "type",
    statusId,
    museum."name" AS museum_name,
    museum.code AS museum_code,
    typology."name" AS typology_name,
    typology.code AS typology_code,
    typology.obsolete AS typology_obsolete,
    periodStr,
    startDate,
    finishDate,
    "precision" AS date_precision,
    dimStr,
    dimUnit."name" AS dim_unit,
    width,
    "length",
    height,
    weight,
    weightUnit,
    authors,
    technologies,
    findPlace,
    mainWords,
    provenance,
    extUrl,
    fund
FROM museum_objects
WHERE name IS NOT NULL AND trim(CAST(name AS VARCHAR)) <> ''
