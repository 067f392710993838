-- Per field, linked users whose value differs from their person's: cleared, added or changed.
WITH {{users_cte}}, {{scope_cte}}, {{entities_cte}}, {{prepared_cte}},
j AS (
  SELECT p.org_unit AS s_org_unit, e.orgUnit AS d_org_unit,
         p.first_name AS s_first_name, e.first_name AS d_first_name,
         p.last_name AS s_last_name, e.last_name AS d_last_name,
         CAST(p.user_id AS VARCHAR) AS s_user_id, CAST(e.user_id AS VARCHAR) AS d_user_id,
         p.gender AS s_gender, e.gender AS d_gender, p.position AS s_position, e.position AS d_position,
         p.phase AS s_phase, e.phase AS d_phase, p.is_sister AS s_is_sister, e.is_sister AS d_is_sister
  FROM prepared_users p JOIN scan_entities e ON e.trackedEntity = p.trackedEntity
  WHERE p.trackedEntity IS NOT NULL
),
pairs AS (
  SELECT 'org_unit' AS field, s_org_unit AS s, d_org_unit AS d FROM j
  UNION ALL SELECT 'first_name', s_first_name, d_first_name FROM j
  UNION ALL SELECT 'last_name', s_last_name, d_last_name FROM j
  UNION ALL SELECT 'user_id', s_user_id, d_user_id FROM j
  UNION ALL SELECT 'gender', s_gender, d_gender FROM j
  UNION ALL SELECT 'position', s_position, d_position FROM j
  UNION ALL SELECT 'phase', s_phase, d_phase FROM j
  UNION ALL SELECT 'is_sister', s_is_sister, d_is_sister FROM j
),
fields AS (
  SELECT * FROM (VALUES ('org_unit'), ('first_name'), ('last_name'), ('user_id'), ('gender'), ('position'),
                        ('phase'), ('is_sister')) t(field)
),
counted AS (
  SELECT f.field,
         coalesce(sum(CASE WHEN p.s IS NULL AND p.d IS NOT NULL THEN 1 ELSE 0 END), 0)::BIGINT AS cleared,
         coalesce(sum(CASE WHEN p.s IS NOT NULL AND p.d IS NULL THEN 1 ELSE 0 END), 0)::BIGINT AS added,
         coalesce(sum(CASE WHEN p.s IS NOT NULL AND p.d IS NOT NULL AND p.s <> p.d THEN 1 ELSE 0 END), 0)::BIGINT AS changed
  FROM fields f LEFT JOIN pairs p ON p.field = f.field
  GROUP BY f.field
)
SELECT field, cleared, added, changed, cleared + added + changed AS differing FROM counted
