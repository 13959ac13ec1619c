SELECT row_id, province_name, measures.* EXCLUDE (row_id), daily_sunrise, daily_sunset, observed_at
FROM {{drop_invalid_timestamps}}
JOIN (SELECT coalesce(COLUMNS(*), 0) FROM {{present_measures}}) AS measures USING (row_id)
