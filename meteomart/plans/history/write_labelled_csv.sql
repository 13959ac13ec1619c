SELECT nullif(province_name, '') AS province_name, measures.* EXCLUDE (row_id),
       nullif(daily_sunrise, '') AS daily_sunrise, nullif(daily_sunset, '') AS daily_sunset, observed_at
FROM {{dedupe_keep_first}}
JOIN {{present_measures}} AS measures USING (row_id)
