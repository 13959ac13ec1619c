SELECT 'location_dim' AS object_name, count(*) AS row_count FROM {{location_dim}}
UNION ALL SELECT 'date_dim', count(*) FROM {{date_dim}}
UNION ALL SELECT 'weather_daily_facts', count(*) FROM {{weather_daily_facts}}
UNION ALL SELECT 'weather_monthly_summary', count(*) FROM {{weather_monthly_summary}}
UNION ALL SELECT 'temperature_trends', count(*) FROM {{temperature_trends}}
UNION ALL SELECT 'rainfall_patterns', count(*) FROM {{rainfall_patterns}}
