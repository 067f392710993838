-- One ACTIVE learning enrollment per prepared user.
WITH {{users_cte}}, {{scope_cte}}, {{entities_cte}}, {{prepared_cte}},
planned AS (
  SELECT p.user_id, p.org_unit, p.time_created,
         CASE WHEN p.trackedEntity IS NULL THEN HASH_UID('entity:' || coalesce(CAST(p.user_id AS VARCHAR), '\N'))
              ELSE p.trackedEntity END AS trackedEntity
  FROM prepared_users p
),
program AS (SELECT uid FROM hmis_metadata WHERE kind = 'program' AND code = 'LEARNING'),
enr AS (
  SELECT te.trackedEntity, unnest(te.enrollments) AS e FROM tracked_entities te WHERE te.deleted IS NOT TRUE
),
existing AS (
  SELECT trackedEntity, count(*) AS n, max(e.enrollment) AS enrollment, max(e.status) AS status,
         max(e.orgUnit) AS orgUnit,
         max(strftime(try_strptime(e.enrolledAt, '%Y-%m-%dT%H:%M:%S.%g'), '%Y-%m-%dT%H:%M:%S.%g')) AS enrolled
  FROM enr WHERE e.program = (SELECT uid FROM program) GROUP BY trackedEntity
)
SELECT p.user_id, p.trackedEntity,
       CASE WHEN coalesce(x.n, 0) = 0 THEN HASH_UID('enrollment:' || p.trackedEntity || ':' || (SELECT uid FROM program))
            WHEN x.n = 1 THEN x.enrollment END AS enrollment,
       p.org_unit AS orgUnit, 'ACTIVE' AS status, p.time_created AS enrolledAt,
       CASE WHEN coalesce(x.n, 0) = 0 THEN 'create' WHEN x.n > 1 THEN 'rejected'
            WHEN x.status IS DISTINCT FROM 'ACTIVE' OR x.orgUnit IS DISTINCT FROM p.org_unit
              OR x.enrolled IS DISTINCT FROM p.time_created THEN 'update'
            ELSE 'unchanged' END AS change_type
FROM planned p LEFT JOIN existing x ON x.trackedEntity = p.trackedEntity
