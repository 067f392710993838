-- Course enrolments of linked users with certificate, completion and existing event.
WITH {{users_cte}}, {{scope_cte}}, {{entities_cte}}, {{prepared_cte}}, {{grades_cte}}, {{completions_cte}}, {{events_cte}}, {{progress_cte}}
SELECT user_id, course_id, trackedEntity, org_unit, enrollment_date, module, category, certificate_issued,
       completion_status, event
FROM progress
