-- Options of the POSITION set numbered by code, name and uid from zero.
WITH opts AS (
  SELECT option_set, o.id AS uid, o.code, o.name FROM (
    SELECT code AS option_set, unnest(options) AS o FROM hmis_metadata WHERE kind = 'option_set' AND code = 'POSITION')
)
SELECT row_number() OVER (ORDER BY code ASC NULLS FIRST, name ASC NULLS FIRST, uid ASC NULLS FIRST) - 1 AS id,
       option_set, code, name, uid
FROM opts
