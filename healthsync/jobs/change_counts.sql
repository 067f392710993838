-- Planned records per payload kind and change type.
WITH {{users_cte}}, {{scope_cte}}, {{entities_cte}}, {{prepared_cte}}, {{grades_cte}}, {{completions_cte}}, {{events_cte}}, {{progress_cte}}, {{prepared_grades_cte}},
entity AS (
  SELECT p.user_id, p.org_unit, p.time_created,
         coalesce(p.trackedEntity, HASH_UID('entity:' || coalesce(CAST(p.user_id AS VARCHAR), '\N'))) AS te,
         CASE WHEN p.trackedEntity IS NULL THEN 'create'
              WHEN p.org_unit IS DISTINCT FROM e.orgUnit OR (a.a_first_name IS NOT NULL AND p.first_name IS DISTINCT FROM e.first_name)
                OR (a.a_last_name IS NOT NULL AND p.last_name IS DISTINCT FROM e.last_name) OR (a.a_user_id IS NOT NULL AND p.user_id IS DISTINCT FROM e.user_id)
                OR (a.a_gender IS NOT NULL AND p.gender IS DISTINCT FROM e.gender) OR (a.a_position IS NOT NULL AND p.position IS DISTINCT FROM e.position)
                OR (a.a_phase IS NOT NULL AND p.phase IS DISTINCT FROM e.phase) OR (a.a_is_sister IS NOT NULL AND p.is_sister IS DISTINCT FROM e.is_sister)
              THEN 'update' ELSE 'unchanged' END AS change_type
  FROM prepared_users p CROSS JOIN attr_ids a LEFT JOIN scan_entities e ON e.trackedEntity = p.trackedEntity
),
existing_enr AS (
  SELECT trackedEntity, count(*) AS n, max(status) AS status, max(orgUnit) AS orgUnit,
         max(strftime(try_strptime(enrolledAt, '%Y-%m-%dT%H:%M:%S.%g'), '%Y-%m-%dT%H:%M:%S.%g')) AS enrolled
  FROM (SELECT te.trackedEntity, unnest(te.enrollments, recursive := true) FROM tracked_entities te WHERE te.deleted IS NOT TRUE)
  WHERE program = (SELECT uid FROM hmis_metadata WHERE kind = 'program' AND code = 'LEARNING')
  GROUP BY trackedEntity
),
enrollment AS (
  SELECT CASE WHEN coalesce(x.n, 0) = 0 THEN 'create' WHEN x.n > 1 THEN 'rejected'
              WHEN x.status IS DISTINCT FROM 'ACTIVE' OR x.orgUnit IS DISTINCT FROM p.org_unit
                OR x.enrolled IS DISTINCT FROM p.time_created THEN 'update' ELSE 'unchanged' END AS change_type
  FROM entity p LEFT JOIN existing_enr x ON x.trackedEntity = p.te
),
grade_keyed AS (
  SELECT p.*, coalesce(p.event, CASE WHEN p.course_stage IS NULL
      THEN HASH_UID('grade_event:' || coalesce(p.trackedEntity, '\N') || ':' || coalesce(p.orgUnit, '\N') || ':'
                    || coalesce(CAST(p.course_id AS VARCHAR), '\N') || ':\N:' || coalesce(p.item_name, '\N'))
      ELSE HASH_UID('grade_event:' || coalesce(p.trackedEntity, '\N') || ':' || coalesce(p.orgUnit, '\N') || ':'
                    || coalesce(CAST(p.course_id AS VARCHAR), '\N') || ':' || p.course_stage) END) AS event_id
  FROM prepared_grades p
),
grade_best AS (
  SELECT * FROM (SELECT k.*, row_number() OVER (PARTITION BY event_id ORDER BY
        time_modified DESC NULLS LAST, item_name DESC NULLS LAST, score DESC NULLS LAST,
        enrollment DESC NULLS LAST, user_id DESC NULLS LAST, module DESC NULLS LAST, category DESC NULLS LAST,
        trackedEntity DESC NULLS LAST, orgUnit DESC NULLS LAST, course_id DESC NULLS LAST,
        course_stage DESC NULLS LAST, event DESC NULLS LAST) AS rn FROM grade_keyed k) WHERE rn = 1
),
grade AS (
  SELECT CASE WHEN d.event IS NULL THEN 'create'
            WHEN (ei.l_course_id IS NOT NULL AND b.course_id IS NOT NULL AND b.course_id IS DISTINCT FROM d.course_id)
              OR (ei.l_course_stage IS NOT NULL AND b.course_stage IS NOT NULL AND b.course_stage IS DISTINCT FROM d.course_stage)
              OR (ei.l_module IS NOT NULL AND b.module IS NOT NULL AND b.module IS DISTINCT FROM d.module)
              OR (ei.l_score IS NOT NULL AND b.score IS NOT NULL AND b.score IS DISTINCT FROM d.score)
              OR (ei.l_category IS NOT NULL AND b.category IS NOT NULL AND b.category IS DISTINCT FROM d.category) THEN 'update'
            ELSE 'unchanged' END AS change_type
  FROM grade_best b CROSS JOIN element_ids ei LEFT JOIN learning_events d ON d.event = b.event_id
),
course_keyed AS (
  SELECT p.*, coalesce(p.event, HASH_UID('course_event:' || coalesce(p.org_unit, '\N') || ':'
      || coalesce(CAST(p.course_id AS VARCHAR), '\N') || ':' || coalesce(CAST(p.user_id AS VARCHAR), '\N'))) AS event_id
  FROM progress p
),
course_best AS (
  SELECT * FROM (SELECT k.*, row_number() OVER (PARTITION BY event_id ORDER BY
        enrollment_date DESC NULLS LAST, completion_status DESC NULLS LAST, certificate_issued DESC NULLS LAST,
        trackedEntity DESC NULLS LAST, category DESC NULLS LAST, module DESC NULLS LAST,
        first_name DESC NULLS LAST, last_name DESC NULLS LAST) AS rn FROM course_keyed k) WHERE rn = 1
),
course AS (
  SELECT CASE WHEN d.event IS NULL THEN 'create'
            WHEN (b.user_id IS NOT NULL AND b.user_id IS DISTINCT FROM d.user_id)
              OR (b.first_name IS NOT NULL AND b.first_name IS DISTINCT FROM d.first_name)
              OR (b.last_name IS NOT NULL AND b.last_name IS DISTINCT FROM d.last_name)
              OR (ei.l_course_id IS NOT NULL AND b.course_id IS NOT NULL AND b.course_id IS DISTINCT FROM d.course_id)
              OR (ei.l_module IS NOT NULL AND b.module IS NOT NULL AND b.module IS DISTINCT FROM d.module)
              OR (ei.l_category IS NOT NULL AND b.category IS NOT NULL AND b.category IS DISTINCT FROM d.category)
              OR (CASE WHEN b.certificate_issued THEN 'true' ELSE 'false' END IS DISTINCT FROM d.certificate_issued)
              OR (b.completion_status IS DISTINCT FROM d.completion_status) THEN 'update'
            ELSE 'unchanged' END AS change_type
  FROM course_best b CROSS JOIN element_ids ei LEFT JOIN course_events d ON d.event = b.event_id
)
SELECT 'entity' AS kind, change_type, count(*) AS rows FROM entity GROUP BY ALL
UNION ALL SELECT 'enrollment', change_type, count(*) FROM enrollment GROUP BY ALL
UNION ALL SELECT 'grade_event', change_type, count(*) FROM grade GROUP BY ALL
UNION ALL SELECT 'course_event', change_type, count(*) FROM course GROUP BY ALL
