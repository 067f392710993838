-- First ten emitted grade events by event id.
WITH {{grades_cte}}, {{entities_cte}}, {{events_cte}}, {{prepared_grades_cte}}, {{grade_changes_cte}}
SELECT event, trackedEntity, orgUnit, course_id, change_type FROM grade_changes
WHERE change_type IN ('create', 'update')
ORDER BY event
LIMIT 10
