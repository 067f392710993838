-- Persons registered again for a platform user, and what has to move to the one that stays.
WITH {{entities_cte}},
entries AS (SELECT trackedEntity, e.enrollment, e.program FROM (SELECT trackedEntity, unnest(enrollments) AS e FROM tracked_entities)),
others AS (
  SELECT s.trackedEntity, s.user_id, l.trackedEntity AS survivor
  FROM scan_entities s JOIN latest_entity l ON l.user_id = s.user_id WHERE s.trackedEntity <> l.trackedEntity
)
SELECT o.*,
       (SELECT count(DISTINCT enrollment) FROM entries e WHERE e.trackedEntity = o.trackedEntity) AS enrollments,
       (SELECT count(*) FROM tracker_events v WHERE v.trackedEntity = o.trackedEntity AND v.deleted IS NOT TRUE) AS events,
       (SELECT count(DISTINCT a.program) FROM entries a JOIN entries b ON a.program = b.program
        WHERE a.trackedEntity = o.trackedEntity AND b.trackedEntity = o.survivor) AS clashes
FROM others o
