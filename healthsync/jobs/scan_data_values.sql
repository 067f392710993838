-- Non-deleted cells of source 'arv' for its listed elements, group org units and trailing six months.
WITH {{relay_cte}}
SELECT v.source, v.dataElement, v.period, v.orgUnit, v.categoryOptionCombo, v.value, v.attributeOptionCombo
FROM window_values v
WHERE v.source = 'arv' AND EXISTS (SELECT 1 FROM src_el e WHERE e.source = v.source AND e.dataElement = v.dataElement)
