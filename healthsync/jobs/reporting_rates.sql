-- Facilities that reported and cells they filled in, per dataset and month.
WITH units AS (SELECT DISTINCT uid, org_unit FROM (
  SELECT uid, unnest(org_units) AS org_unit FROM hmis_metadata WHERE kind = 'dataset') WHERE org_unit IS NOT NULL),
elements AS (SELECT DISTINCT uid, element FROM (SELECT uid, unnest(members) AS element FROM hmis_metadata WHERE kind = 'dataset')),
months AS (SELECT strftime(m, '%Y%m') AS period FROM generate_series(TIMESTAMP '2020-01-01', date_trunc('month', TIMESTAMP '{as_of}'), INTERVAL 1 MONTH) g(m)),
filled AS (
  SELECT u.uid, v.period, v.orgUnit, v.dataElement FROM data_values v
  JOIN elements e ON e.element = v.dataElement JOIN units u ON u.uid = e.uid AND u.org_unit = v.orgUnit
  WHERE v.source = 'central' AND v.deleted IS NOT TRUE AND v.value <> ''
)
SELECT n.uid AS dataset_id, m.period, n.expected, count(DISTINCT f.orgUnit) AS reported,
       count(DISTINCT CASE WHEN f.orgUnit IS NOT NULL THEN (f.orgUnit, f.dataElement) END) AS cells
FROM (SELECT uid, count(*) AS expected FROM units GROUP BY uid) n CROSS JOIN months m
LEFT JOIN filled f ON f.uid = n.uid AND f.period = m.period
GROUP BY ALL
