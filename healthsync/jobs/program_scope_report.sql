-- Org units of users missing from the learning program, with rows affected.
WITH {{users_cte}}, {{scope_cte}}
SELECT org_unit, count(*) AS rows FROM extract_users
WHERE org_unit IS NOT NULL AND org_unit NOT IN (SELECT org_unit FROM learning_ou)
GROUP BY org_unit
