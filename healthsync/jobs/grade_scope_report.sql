-- Enrollment org units of linked grades missing from the learning program.
WITH {{grades_cte}}, {{entities_cte}}, {{events_cte}}, {{prepared_grades_cte}}
SELECT orgUnit AS org_unit, count(*) AS rows FROM linked_grades
WHERE orgUnit IS NOT NULL
  AND orgUnit NOT IN (SELECT DISTINCT unnest(org_units) FROM hmis_metadata WHERE kind = 'program' AND code = 'LEARNING')
GROUP BY orgUnit
