-- Grades snapshot: non-null raw grades with item course and name; score rounded
-- half-up to 2 places in exact integer arithmetic on the 5-place decimals.
WITH items AS (
  SELECT g.id AS itemid, c.id AS course_id, g.itemname AS item_name
  FROM lms_catalog c, unnest(c.grade_items) AS u(g)
  WHERE c.kind = 'course'
),
scaled AS (
  SELECT gg.*, CAST(gg.rawgrade * 100000 AS HUGEINT) AS a, CAST(gg.rawgrademax * 100000 AS HUGEINT) AS b
  FROM mdl_grade_grades gg WHERE gg.rawgrade IS NOT NULL
)
SELECT s.userid AS user_id, i.course_id, s.rawgrade AS grade, s.rawgrademax AS grade_max,
       CASE WHEN s.b = 0 THEN NULL
            ELSE sign(s.a) * sign(s.b) * ((abs(s.a) * 20000 + abs(s.b)) // (2 * abs(s.b))) / 100.0 END AS score,
       i.item_name,
       make_timestamp(s.timemodified * 1000000) AS time_modified
FROM scaled s LEFT JOIN items i ON i.itemid = s.itemid
