-- Emitted grade events with the number of data values each payload record carries.
WITH {{grades_cte}}, {{entities_cte}}, {{events_cte}}, {{prepared_grades_cte}}, {{grade_changes_cte}}
SELECT event,
       CAST((course_id IS NOT NULL)::INT + (course_stage IS NOT NULL)::INT + (module IS NOT NULL)::INT
            + (score IS NOT NULL)::INT + (category IS NOT NULL)::INT AS INTEGER) AS "values"
FROM grade_changes WHERE change_type IN ('create', 'update')
