SELECT run_date, block_start, block_end, hours.* EXCLUDE (response_id)
FROM {{attach_daily}} AS hours
JOIN {{block_actions}} AS blocks USING (response_id)
WHERE action = 'commit'
