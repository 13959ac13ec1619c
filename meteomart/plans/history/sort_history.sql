SELECT * FROM {{drop_invalid_timestamps}} ORDER BY province_name NULLS LAST, observed_at, row_id
