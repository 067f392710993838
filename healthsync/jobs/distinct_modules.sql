-- Distinct category id and name pairs of the courses.
WITH {{grades_cte}}
SELECT DISTINCT category_id, category_name FROM extract_courses
