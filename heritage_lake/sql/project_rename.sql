SELECT
    id, name, productionPlace, description, partsCount, regNumber, invNumber, gikNumber, "type", statusId,
    periodStr, startDate, finishDate, "precision" AS date_precision, dimStr, width, "length", height, weight,
    weightUnit, authors, technologies, findPlace, mainWords, provenance, extUrl, fund
FROM museum_objects
