-- Prepared users whose person holds several learning enrollments.
WITH {{users_cte}}, {{scope_cte}}, {{entities_cte}}, {{prepared_cte}},
enr AS (
  SELECT trackedEntity, count(*) AS n FROM (
    SELECT te.trackedEntity, unnest(te.enrollments) AS e FROM tracked_entities te WHERE te.deleted IS NOT TRUE)
  WHERE e.program = (SELECT uid FROM hmis_metadata WHERE kind = 'program' AND code = 'LEARNING')
  GROUP BY trackedEntity
)
SELECT p.user_id, p.trackedEntity FROM prepared_users p JOIN enr ON enr.trackedEntity = p.trackedEntity
WHERE enr.n > 1
