-- Per course: linked enrolments ready to sync, completed, certified and with an existing event.
WITH {{users_cte}}, {{scope_cte}}, {{entities_cte}}, {{prepared_cte}}, {{grades_cte}}, {{completions_cte}}, {{events_cte}}, {{progress_cte}}
SELECT course_id, module, category, count(*) AS enrollments,
       sum(CASE WHEN completion_status = '1' THEN 1 ELSE 0 END)::BIGINT AS completed,
       sum(CASE WHEN certificate_issued THEN 1 ELSE 0 END)::BIGINT AS certified,
       count(event) AS with_event
FROM progress GROUP BY course_id, module, category
