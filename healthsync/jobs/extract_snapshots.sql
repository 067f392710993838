-- Extract job report for a fresh output folder: no previous snapshots.
SELECT 'users' AS name, 0::BIGINT AS old_rows, count(*) AS new_rows, false AS shrank
FROM mdl_user u LEFT JOIN mdl_cohort_members m ON m.userid = u.id
LEFT JOIN mdl_local_otp_customdata p ON p.userid = u.id WHERE u.deleted = 0
UNION ALL SELECT 'grades', 0, count(*), false FROM mdl_grade_grades WHERE rawgrade IS NOT NULL
UNION ALL SELECT 'courses', 0, count(*), false FROM lms_catalog WHERE kind = 'course'
UNION ALL SELECT 'enrollments', 0, count(*), false FROM mdl_user_enrolments
UNION ALL SELECT 'certificates', 0, count(*), false FROM mdl_tool_certificate_issues
UNION ALL SELECT 'completions', 0, count(*), false
FROM mdl_course_modules_completion cmc
JOIN (SELECT m.id AS coursemoduleid FROM lms_catalog c, unnest(c.modules) AS u(m)
      WHERE c.kind = 'course' AND m.module = 18) q ON q.coursemoduleid = cmc.coursemoduleid
