-- Learners, enrolments, completions and certificates of every facility of the course program.
WITH {{users_cte}}, {{scope_cte}}, {{entities_cte}}, {{prepared_cte}}, {{grades_cte}}, {{completions_cte}}, {{events_cte}}, {{progress_cte}},
units AS (SELECT DISTINCT org_unit FROM (
  SELECT unnest(org_units) AS org_unit FROM hmis_metadata WHERE kind = 'program' AND code = 'COURSES') WHERE org_unit IS NOT NULL)
SELECT u.org_unit, o.name AS ou_name, k.name AS country, count(DISTINCT p.user_id) AS learners,
       count(DISTINCT CASE WHEN p.user_id IS NOT NULL THEN (p.user_id, p.course_id) END) AS enrolments,
       count(DISTINCT CASE WHEN p.completion_status = '1' THEN (p.user_id, p.course_id) END) AS completed,
       count(DISTINCT CASE WHEN p.certificate_issued THEN (p.user_id, p.course_id) END) AS certified
FROM units u LEFT JOIN hmis_metadata o ON o.uid = u.org_unit LEFT JOIN hmis_metadata k ON k.uid = o.parent
LEFT JOIN progress p ON p.org_unit = u.org_unit
GROUP BY ALL
