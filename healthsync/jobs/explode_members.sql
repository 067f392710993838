-- Org units of every program, org-unit group and dataset.
SELECT DISTINCT scope_id, kind, org_unit FROM (
  SELECT uid AS scope_id, kind, unnest(org_units) AS org_unit FROM hmis_metadata
  WHERE kind IN ('program', 'org_unit_group', 'dataset'))
