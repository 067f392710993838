-- Non-deleted grade events with typed values.
WITH {{events_cte}}
SELECT * FROM learning_events
