-- Pre-test and post-test scores per course over the learners who took both.
WITH {{grades_cte}},
staged AS (
  SELECT user_id, course_id, score, time_modified,
         CASE WHEN regexp_matches(item_name, '(^|[^\pL\pM\p{Nd}\p{Pc}])[pP]r(e|\x{e9}|e\x{301})($|[^\pL\pM\p{Nd}\p{Pc}])') THEN 'PRE_TEST'
              WHEN regexp_matches(item_name, '(^|[^\pL\pM\p{Nd}\p{Pc}])[pP]ost($|[^\pL\pM\p{Nd}\p{Pc}])') THEN 'POST_TEST' END AS stage
  FROM extract_grades WHERE course_id IS NOT NULL AND score IS NOT NULL
),
last AS (
  SELECT user_id, course_id, stage, score FROM staged WHERE stage IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, course_id, stage ORDER BY time_modified DESC, score DESC) = 1
)
SELECT a.course_id, c.course_name, count(*) AS learners, avg(a.score) AS mean_pre, avg(b.score) AS mean_post,
       count(*) FILTER (WHERE b.score > a.score) AS improved
FROM last a JOIN last b ON b.user_id = a.user_id AND b.course_id = a.course_id AND a.stage = 'PRE_TEST' AND b.stage = 'POST_TEST'
LEFT JOIN extract_courses c ON c.course_id = a.course_id
GROUP BY ALL
