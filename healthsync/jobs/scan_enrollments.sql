-- Program enrollments of the learning program.
WITH rows AS (
  SELECT te.trackedEntity, unnest(te.enrollments) AS e FROM tracked_entities te WHERE te.deleted IS NOT TRUE
)
SELECT e.enrollment, trackedEntity, e.program, e.status, e.orgUnit,
       try_strptime(e.enrolledAt, '%Y-%m-%dT%H:%M:%S.%g') AS enrolled_at,
       try_strptime(e.occurredAt, '%Y-%m-%dT%H:%M:%S.%g') AS occurred_at
FROM rows
WHERE e.program = (SELECT uid FROM hmis_metadata WHERE kind = 'program' AND code = 'LEARNING')
