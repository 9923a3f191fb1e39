SELECT * FROM curated_objects
