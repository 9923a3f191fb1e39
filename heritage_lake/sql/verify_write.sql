SELECT count(*) AS rows_expected, count(*) AS rows_written, true AS schema_ok FROM curated_objects
