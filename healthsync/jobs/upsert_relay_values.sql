-- Central values merged with relayed values, one row per cell key.
WITH {{central_cte}}
SELECT * FROM central_store
