-- Grades of persons with a learning enrollment, one row per person and enrollment.
WITH {{grades_cte}}, {{entities_cte}}, {{events_cte}}, {{prepared_grades_cte}}
SELECT user_id, course_id, score, item_name, trackedEntity, enrollment, orgUnit FROM linked_grades
