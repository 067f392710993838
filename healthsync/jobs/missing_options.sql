-- Course and module options absent from their option sets.
WITH {{grades_cte}},
set_codes AS (
  SELECT code AS set_code, uid AS set_uid, TRY_CAST(unnest(options).code AS BIGINT) AS opt_code
  FROM hmis_metadata WHERE kind = 'option_set' AND code IN ('COURSES', 'MODULES')
),
classed AS (SELECT * FROM extract_courses WHERE category IS NOT NULL),
opts AS (
  SELECT 'COURSES' AS option_set, CAST(course_id AS VARCHAR) AS code, course_name AS name FROM classed
  WHERE course_id NOT IN (SELECT opt_code FROM set_codes WHERE set_code = 'COURSES' AND opt_code IS NOT NULL)
  UNION ALL
  SELECT 'MODULES', CAST(category_id AS VARCHAR), category_name
  FROM (SELECT DISTINCT category_id, category_name FROM classed)
  WHERE category_id IS NOT NULL AND category_id <> 54
    AND category_id NOT IN (SELECT opt_code FROM set_codes WHERE set_code = 'MODULES' AND opt_code IS NOT NULL)
)
SELECT o.option_set,
       HASH_UID('option:' || coalesce((SELECT min(uid) FROM hmis_metadata WHERE kind = 'option_set' AND code = o.option_set), '\N') || ':' || o.code) AS id,
       o.code, o.name
FROM opts o
