-- Values relayed from every source: listed, recent, recoded, never summed.
WITH {{relay_cte}}
SELECT source, dataElement, period, orgUnit, categoryOptionCombo, value FROM recoded WHERE listed
