-- Person creates and updates for the prepared users.
WITH {{users_cte}}, {{scope_cte}}, {{entities_cte}}, {{prepared_cte}},
joined AS (
  SELECT p.*, e.orgUnit AS d_ou, e.first_name AS d_first_name, e.last_name AS d_last_name,
         e.user_id AS d_user_id, e.gender AS d_gender, e.position AS d_position, e.phase AS d_phase,
         e.is_sister AS d_is_sister
  FROM prepared_users p LEFT JOIN scan_entities e ON e.trackedEntity = p.trackedEntity
)
SELECT j.user_id,
       CASE WHEN j.trackedEntity IS NULL THEN HASH_UID('entity:' || coalesce(CAST(j.user_id AS VARCHAR), '\N'))
            ELSE j.trackedEntity END AS trackedEntity,
       CASE WHEN j.trackedEntity IS NULL THEN j.org_unit ELSE j.d_ou END AS orgUnit,
       CASE WHEN j.trackedEntity IS NULL THEN 'create'
            WHEN j.org_unit IS DISTINCT FROM j.d_ou OR (j.first_name IS DISTINCT FROM j.d_first_name)
              OR (j.last_name IS DISTINCT FROM j.d_last_name) OR (j.user_id IS DISTINCT FROM j.d_user_id)
              OR (j.gender IS DISTINCT FROM j.d_gender) OR (j.position IS DISTINCT FROM j.d_position)
              OR (j.phase IS DISTINCT FROM j.d_phase) OR (j.is_sister IS DISTINCT FROM j.d_is_sister)
            THEN 'update' ELSE 'unchanged' END AS change_type,
       list_filter([
         {'attribute': a.a_first_name, 'value': j.first_name},
         {'attribute': a.a_last_name, 'value': j.last_name},
         {'attribute': a.a_user_id, 'value': CAST(j.user_id AS VARCHAR)},
         {'attribute': a.a_gender, 'value': j.gender},
         {'attribute': a.a_position, 'value': j.position},
         {'attribute': a.a_phase, 'value': j.phase},
         {'attribute': a.a_is_sister, 'value': j.is_sister}], lambda x: x.value IS NOT NULL) AS attributes
FROM joined j, attr_ids a
