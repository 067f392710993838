-- Grades with course name, module and class from complete courses only.
WITH {{grades_cte}}
SELECT user_id, course_id, score, item_name, time_modified, course_name, module, category FROM attached_grades
