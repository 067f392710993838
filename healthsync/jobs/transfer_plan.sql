-- Linked users whose facility is no longer their person's, with both facilities.
WITH {{users_cte}}, {{scope_cte}}, {{entities_cte}}, {{prepared_cte}}
SELECT c.user_id, c.trackedEntity, c.dest AS from_org_unit, c.org_unit AS to_org_unit, f.name AS from_name, t.name AS to_name,
       coalesce(f.parent <> t.parent, false) AS abroad
FROM coded_users c LEFT JOIN hmis_metadata f ON f.uid = c.dest LEFT JOIN hmis_metadata t ON t.uid = c.org_unit
WHERE c.user_id IN (SELECT user_id FROM coded_users GROUP BY user_id HAVING count(*) = 1)
  AND c.trackedEntity IS NOT NULL AND c.org_unit <> c.dest
