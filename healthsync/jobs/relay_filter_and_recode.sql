-- Rows of source 'arv' with any listed cell, legacy combos recoded.
WITH {{relay_cte}}
SELECT source, dataElement, period, orgUnit, categoryOptionCombo, value, attributeOptionCombo
FROM recoded WHERE source = 'arv'
