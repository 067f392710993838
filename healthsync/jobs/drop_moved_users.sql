-- Linked users kept only when their org unit is their person's current one.
WITH {{users_cte}}, {{scope_cte}}, {{entities_cte}},
linked AS (SELECT s.*, l.trackedEntity FROM scoped_users s LEFT JOIN latest_entity l ON l.user_id = s.user_id)
SELECT k.* FROM linked k LEFT JOIN scan_entities e ON e.trackedEntity = k.trackedEntity
WHERE k.trackedEntity IS NULL OR k.org_unit = coalesce(e.owner_org_unit, e.orgUnit)
