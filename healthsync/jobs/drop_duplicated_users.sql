-- In-scope users whose user id occurs exactly once.
WITH {{users_cte}}, {{scope_cte}}
SELECT * FROM scoped_users
WHERE user_id IN (SELECT user_id FROM scoped_users GROUP BY user_id HAVING count(*) = 1)
