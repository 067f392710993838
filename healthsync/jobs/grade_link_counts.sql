-- Grades kept and lost at each link.
WITH {{grades_cte}}, {{entities_cte}}, {{events_cte}}, {{prepared_grades_cte}},
pairs AS (SELECT s.trackedEntity FROM extract_grades g LEFT JOIN scan_entities s ON s.user_id = g.user_id)
SELECT 1 AS position, 'grades' AS step, (SELECT count(*) FROM extract_grades) AS rows, 0 AS dropped
UNION ALL SELECT 2, 'person', count(trackedEntity), count(*) - count(trackedEntity) FROM pairs
UNION ALL SELECT 3, 'enrollment', (SELECT count(*) FROM linked_grades),
  (SELECT count(*) FROM pairs WHERE trackedEntity IS NOT NULL AND trackedEntity NOT IN (SELECT trackedEntity FROM learning_enrollments))
UNION ALL SELECT 4, 'program', (SELECT count(*) FROM staged_grades), (SELECT count(*) FROM linked_grades) - (SELECT count(*) FROM staged_grades)
UNION ALL SELECT 5, 'event', (SELECT count(*) FROM prepared_grades), 0
