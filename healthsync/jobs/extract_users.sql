-- Users snapshot: non-deleted accounts, one row per membership, decoded profile.
SELECT u.id AS user_id,
       u.firstname AS first_name,
       u.lastname AS last_name,
       make_timestamp(u.timecreated * 1000000) AS time_created,
       make_timestamp(u.lastaccess * 1000000) AS last_access,
       c.idnumber AS org_unit,
       CASE WHEN p.gender = '1' THEN 'Male' WHEN p.gender = '2' THEN 'Female' END AS gender,
       CASE WHEN lower(p.cadre) = 'unassigned' THEN NULL ELSE substr(p.cadre, 1, 100) END AS position,
       CASE WHEN lower(p.program_stage) = 'unassigned' THEN NULL ELSE substr(p.program_stage, 1, 100) END AS phase,
       CASE WHEN p.is_sister = 1 THEN 'YES' ELSE 'NO' END AS is_sister
FROM mdl_user u
LEFT JOIN mdl_cohort_members m ON m.userid = u.id
LEFT JOIN (SELECT id, idnumber FROM lms_catalog WHERE kind = 'cohort') c ON c.id = m.cohortid
LEFT JOIN mdl_local_otp_customdata p ON p.userid = u.id
WHERE u.deleted = 0
