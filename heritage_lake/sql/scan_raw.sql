SELECT * FROM museum_objects
