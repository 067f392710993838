-- Persons of the person type as flat rows with profile attributes as columns.
WITH {{entities_cte}}
SELECT * FROM scan_entities
