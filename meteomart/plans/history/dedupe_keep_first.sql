SELECT *
FROM {{drop_invalid_timestamps}}
QUALIFY row_id = min(row_id) OVER (PARTITION BY province_name, observed_at)
