-- Data values sent with new and changed grade and course events.
WITH {{users_cte}}, {{scope_cte}}, {{entities_cte}}, {{prepared_cte}}, {{grades_cte}}, {{completions_cte}}, {{events_cte}}, {{progress_cte}},
{{prepared_grades_cte}}, {{grade_changes_cte}}, {{course_changes_cte}},
sent AS (
  SELECT 'grade_event' AS kind, event, unnest([
      {'code': 'LRN_COURSE_ID', 'value': CAST(course_id AS VARCHAR)}, {'code': 'LRN_COURSE_STAGE', 'value': course_stage},
      {'code': 'LRN_MODULE', 'value': CAST(module AS VARCHAR)}, {'code': 'LRN_SCORE', 'value': printf('%.2f', score)},
      {'code': 'LRN_CATEGORY', 'value': category}]) AS v
  FROM grade_changes WHERE change_type IN ('create', 'update')
  UNION ALL
  SELECT 'course_event', event, unnest([
      {'code': 'CRS_USER_ID', 'value': CAST(user_id AS VARCHAR)}, {'code': 'CRS_FIRST_NAME', 'value': first_name},
      {'code': 'CRS_LAST_NAME', 'value': last_name}, {'code': 'CRS_COURSE_ID', 'value': CAST(course_id AS VARCHAR)},
      {'code': 'CRS_MODULE', 'value': CAST(module AS VARCHAR)}, {'code': 'CRS_CATEGORY', 'value': category},
      {'code': 'CRS_CERTIFICATE_ISSUED', 'value': certificate_issued}, {'code': 'CRS_COMPLETION_STATUS', 'value': completion_status}])
  FROM course_changes WHERE change_type IN ('create', 'update')
)
SELECT s.kind, s.event, m.uid AS data_element, s.v.value AS value, 'healthsync' AS stored_by
FROM sent s JOIN hmis_metadata m ON m.kind = 'data_element' AND m.code = s.v.code
WHERE s.v.value IS NOT NULL
