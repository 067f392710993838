-- New course enrolments per month, and certificates within 30, 90 and 180 days of them.
WITH methods AS (
  SELECT e.id AS enrolid, c.id AS course_id FROM lms_catalog c, unnest(c.enrol_methods) AS u(e) WHERE c.kind = 'course'
),
starts AS (
  SELECT ue.userid, m.course_id, min(ue.timecreated) AS start
  FROM mdl_user_enrolments ue JOIN methods m ON m.enrolid = ue.enrolid
  WHERE m.course_id IS NOT NULL AND make_timestamp(ue.timecreated * 1000000)::DATE <= DATE '{as_of}' GROUP BY ALL
),
waits AS (
  SELECT s.*, (SELECT min(c.timecreated - s.start) FROM mdl_tool_certificate_issues c
               WHERE c.userid = s.userid AND c.courseid = s.course_id AND c.timecreated >= s.start
                 AND make_timestamp(c.timecreated * 1000000)::DATE <= DATE '{as_of}') AS wait
  FROM starts s
),
months AS (
  SELECT date_trunc('month', make_timestamp(start * 1000000))::DATE AS m, count(*) AS enrolled,
         count(*) FILTER (WHERE wait <= 30 * 86400) AS a, count(*) FILTER (WHERE wait <= 90 * 86400) AS b,
         count(*) FILTER (WHERE wait <= 180 * 86400) AS c
  FROM waits GROUP BY ALL
)
SELECT strftime(m, '%Y%m') AS month, enrolled,
       CASE WHEN last_day(m) + 30 <= DATE '{as_of}' THEN a END AS within_30,
       CASE WHEN last_day(m) + 90 <= DATE '{as_of}' THEN b END AS within_90,
       CASE WHEN last_day(m) + 180 <= DATE '{as_of}' THEN c END AS within_180
FROM months
