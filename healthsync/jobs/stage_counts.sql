-- Rows of the users snapshot by first failing preparation step.
WITH {{users_cte}}, {{scope_cte}}, {{entities_cte}},
flags AS (
  SELECT u.*,
         u.org_unit IN (SELECT org_unit FROM learning_ou) AS in_learning,
         u.org_unit IN (SELECT org_unit FROM courses_ou) AS in_courses
  FROM extract_users u
),
counted AS (
  SELECT f.*, sum(CASE WHEN f.org_unit IS NOT NULL AND f.in_learning AND f.in_courses THEN 1 ELSE 0 END)
              OVER (PARTITION BY f.user_id) AS scoped_rows,
         l.trackedEntity AS te, coalesce(l.owner_org_unit, l.orgUnit) AS dest
  FROM flags f LEFT JOIN latest_entity l ON l.user_id = f.user_id
)
SELECT CASE WHEN org_unit IS NULL THEN 'no_org_unit'
            WHEN NOT coalesce(in_learning, false) THEN 'not_in_learning'
            WHEN NOT coalesce(in_courses, false) THEN 'not_in_courses'
            WHEN scoped_rows > 1 THEN 'duplicated_user'
            WHEN te IS NOT NULL AND org_unit IS DISTINCT FROM dest THEN 'moved_user'
            ELSE 'kept' END AS reason,
       count(*) AS rows
FROM counted GROUP BY 1
