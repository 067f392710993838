-- Planned grade events: one per final event id, created or updated on a one-sided difference.
WITH {{grades_cte}}, {{entities_cte}}, {{events_cte}}, {{prepared_grades_cte}}, {{grade_changes_cte}}
SELECT event, trackedEntity, enrollment, orgUnit, course_id, course_stage, change_type FROM grade_changes
