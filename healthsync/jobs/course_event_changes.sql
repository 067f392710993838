-- Planned course events: one per final event id, created or updated on a one-sided difference.
WITH {{users_cte}}, {{scope_cte}}, {{entities_cte}}, {{prepared_cte}}, {{grades_cte}}, {{completions_cte}}, {{events_cte}}, {{progress_cte}}, {{course_changes_cte}}
SELECT event, trackedEntity, orgUnit, user_id, course_id, occurredAt, change_type FROM course_changes
