SELECT province_name, max(observed_at)::DATE AS last_date
FROM {{drop_invalid_timestamps}}
GROUP BY province_name
