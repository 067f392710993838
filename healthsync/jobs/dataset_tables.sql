-- Central aggregate values of each dataset's elements and org units, with names.
WITH ds AS (SELECT uid, name, members, org_units FROM hmis_metadata WHERE kind = 'dataset'),
ds_el AS (SELECT DISTINCT uid AS dataset_uid, name AS dataset, dataElement FROM (
           SELECT uid, name, unnest(members) AS dataElement FROM ds)),
ds_ou AS (SELECT DISTINCT uid AS dataset_uid, orgUnit FROM (SELECT uid, unnest(org_units) AS orgUnit FROM ds)),
vals AS (
  SELECT * FROM data_values
  WHERE source = 'central' AND deleted IS NOT TRUE AND regexp_full_match(period, '[0-9]{6}')
    AND period >= '202001' AND period <= strftime(DATE '{as_of}', '%Y%m')
)
SELECT e.dataset, v.dataElement AS dx, dx.name AS dx_name, v.period AS pe, v.orgUnit AS ou, ou.name AS ou_name,
       v.categoryOptionCombo AS co, co.name AS co_name, v.value
FROM vals v
JOIN ds_el e ON e.dataElement = v.dataElement
JOIN ds_ou u ON u.dataset_uid = e.dataset_uid AND u.orgUnit = v.orgUnit
LEFT JOIN (SELECT uid, name FROM hmis_metadata WHERE kind = 'data_element') dx ON dx.uid = v.dataElement
LEFT JOIN (SELECT uid, name FROM hmis_metadata WHERE kind = 'org_unit') ou ON ou.uid = v.orgUnit
LEFT JOIN (SELECT uid, name FROM hmis_metadata WHERE kind = 'category_option_combo') co ON co.uid = v.categoryOptionCombo
