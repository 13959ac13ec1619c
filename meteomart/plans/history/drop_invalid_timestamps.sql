SELECT * FROM {{timed_history}} WHERE observed_at IS NOT NULL
