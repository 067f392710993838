-- Users whose org unit is assigned to both the learning and course programs.
WITH {{users_cte}}, {{scope_cte}}
SELECT * FROM scoped_users
