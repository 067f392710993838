-- Courses snapshot with category name and a class from the course name.
SELECT c.id AS course_id, c.name AS course_name, c.category_id, k.name AS category_name,
       CASE WHEN lower(c.name) LIKE '%-med-%' THEN 'MEDICAL'
            WHEN lower(c.name) LIKE '%-mgt-%' THEN 'MANAGEMENT' END AS category
FROM lms_catalog c
LEFT JOIN (SELECT id, name FROM lms_catalog WHERE kind = 'category') k ON k.id = c.category_id
WHERE c.kind = 'course'
