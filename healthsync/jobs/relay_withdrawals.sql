-- Cells of the relay whose every row has been deleted by its source.
WITH {{relay_cte}},
cells AS (
  SELECT v.source, v.dataElement, v.period, v.orgUnit,
         CASE WHEN list_contains(c.legacy, v.categoryOptionCombo) THEN c.default_uid ELSE v.categoryOptionCombo END AS categoryOptionCombo,
         coalesce(v.deleted, false) AS deleted, v.lastUpdated
  FROM data_values v JOIN src_ou o ON o.source = v.source AND o.orgUnit = v.orgUnit
  JOIN src_el e ON e.source = v.source AND e.dataElement = v.dataElement, combos c
  WHERE regexp_full_match(v.period, '[0-9]{4}(0[1-9]|1[0-2])')
)
SELECT source, dataElement, period, orgUnit, categoryOptionCombo, max(lastUpdated) AS lastUpdated
FROM cells GROUP BY ALL HAVING bool_and(deleted)
