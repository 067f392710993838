-- One row per option of every option set.
SELECT option_set, option_set_id, o.id AS uid, o.code, o.name FROM (
  SELECT code AS option_set, uid AS option_set_id, unnest(options) AS o FROM hmis_metadata WHERE kind = 'option_set')
