-- Totals of the central store per element and country for each quarter and year.
WITH {{central_cte}},
numbers AS (
  SELECT s.dataElement, s.orgUnit, coalesce(m.parent, 'NONE') AS parent, s.period[1:4] AS year,
         CAST((CAST(s.period[5:6] AS INTEGER) + 2) // 3 AS VARCHAR) AS quarter, CAST(s.value AS DOUBLE) AS value
  FROM central_store s LEFT JOIN hmis_metadata m ON m.uid = s.orgUnit
  WHERE regexp_full_match(s.period, '[0-9]{4}(0[1-9]|1[0-2])') AND regexp_full_match(s.value, '-?[0-9]+([.][0-9]+)?')
),
spread AS (
  SELECT dataElement, orgUnit, value, unnest([parent, 'ALL']) AS country, year, quarter FROM numbers
)
SELECT dataElement, country, period, sum(value) AS total, count(DISTINCT orgUnit) AS facilities
FROM (SELECT *, unnest([year || 'Q' || quarter, year]) AS period FROM spread) GROUP BY ALL
