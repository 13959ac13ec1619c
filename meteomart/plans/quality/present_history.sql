SELECT province_name, observed_at, measures.*
FROM {{timed_history}}
JOIN {{present_measures}} AS measures USING (row_id)
