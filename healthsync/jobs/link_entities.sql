-- In-scope users with the id of their latest person.
WITH {{users_cte}}, {{scope_cte}}, {{entities_cte}}
SELECT s.*, l.trackedEntity FROM scoped_users s LEFT JOIN latest_entity l ON l.user_id = s.user_id
