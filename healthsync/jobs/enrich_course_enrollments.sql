-- Course enrolments with prepared user fields, course fields and completion state.
WITH {{users_cte}}, {{scope_cte}}, {{entities_cte}}, {{prepared_cte}}, {{grades_cte}}, {{completions_cte}}, {{events_cte}}, {{progress_cte}}
SELECT * FROM enriched
