-- One person per user: latest created, ties to the greater id.
WITH {{entities_cte}}
SELECT * FROM latest_entity
