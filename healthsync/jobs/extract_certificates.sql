-- Certificates snapshot with template name; course ids as stored.
SELECT ci.userid AS user_id, t.name AS certificate_name,
       make_timestamp(ci.timecreated * 1000000) AS issue_date, ci.courseid AS course_id
FROM mdl_tool_certificate_issues ci
LEFT JOIN (SELECT id, name FROM lms_catalog WHERE kind = 'certificate_template') t ON t.id = ci.templateid
