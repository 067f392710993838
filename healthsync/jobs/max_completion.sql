-- Highest quiz completion state per user and course.
WITH {{completions_cte}}
SELECT * FROM max_completion
