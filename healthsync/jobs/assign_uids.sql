-- Person ids: existing ids kept, others derived from the user id.
WITH {{users_cte}}, {{entities_cte}},
keyed AS (
  SELECT user_id, trackedEntity AS existing FROM scan_entities
  UNION ALL
  SELECT user_id, NULL FROM extract_users WHERE user_id NOT IN (SELECT user_id FROM scan_entities)
)
SELECT user_id, coalesce(nullif(existing, ''), HASH_UID('entity:' || coalesce(CAST(user_id AS VARCHAR), '\N'))) AS uid
FROM keyed
