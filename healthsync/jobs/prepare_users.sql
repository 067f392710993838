-- Eligible, linked and coded users.
WITH {{users_cte}}, {{scope_cte}}, {{entities_cte}}, {{prepared_cte}}
SELECT * FROM prepared_users
