-- Final grade event ids that several grade rows map to.
WITH {{grades_cte}}, {{entities_cte}}, {{events_cte}}, {{prepared_grades_cte}}, {{grade_changes_cte}}
SELECT event_id, count(*) - 1 AS rejected FROM keyed GROUP BY event_id HAVING count(*) > 1
