-- Existing grade event of each prepared grade row.
WITH {{grades_cte}}, {{entities_cte}}, {{events_cte}}, {{prepared_grades_cte}}
SELECT user_id, trackedEntity, orgUnit, course_id, course_stage, event FROM prepared_grades
