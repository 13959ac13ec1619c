SELECT 'location_dim' AS object_name, [province_name] AS labels, [location_id, record_count]::DOUBLE[] AS numbers
FROM {{location_dim}}
UNION ALL
SELECT 'date_dim', [date_key::VARCHAR, season], list_value(*COLUMNS(* EXCLUDE (date_key, season)))
FROM {{date_dim}}
UNION ALL
SELECT 'weather_daily_facts', [province_name, date_key::VARCHAR],
       list_value(*COLUMNS(* EXCLUDE (province_name, date_key)))
FROM {{weather_daily_facts}}
UNION ALL
SELECT 'weather_monthly_summary', [province_name, year || '-' || month], list_value(*COLUMNS(* EXCLUDE (province_name)))
FROM {{weather_monthly_summary}}
UNION ALL
SELECT 'temperature_trends', [province_name, date_key::VARCHAR],
       list_value(*COLUMNS(* EXCLUDE (province_name, date_key)))
FROM {{temperature_trends}}
UNION ALL
SELECT 'rainfall_patterns', [province_name, year || '-' || month, season],
       list_value(*COLUMNS(* EXCLUDE (province_name, season)))
FROM {{rainfall_patterns}}
