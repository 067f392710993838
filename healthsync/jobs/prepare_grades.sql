-- Grades linked to persons, enrollments and existing events.
WITH {{grades_cte}}, {{entities_cte}}, {{events_cte}}, {{prepared_grades_cte}}
SELECT user_id, trackedEntity, enrollment, orgUnit, course_id, course_stage, module, score, category,
       item_name, time_modified, event
FROM prepared_grades
