-- Facilities of linked course enrolments missing from the course program, with rows affected.
WITH {{users_cte}}, {{scope_cte}}, {{entities_cte}}, {{prepared_cte}}, {{grades_cte}}, {{completions_cte}}, {{events_cte}}, {{progress_cte}}
SELECT org_unit, count(*) AS rows FROM enriched
WHERE trackedEntity IS NOT NULL AND org_unit IS NOT NULL
  AND org_unit NOT IN (SELECT DISTINCT unnest(org_units) FROM hmis_metadata WHERE kind = 'program' AND code = 'COURSES')
GROUP BY org_unit
