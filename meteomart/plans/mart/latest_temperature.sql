SELECT province_name, date_key, avg_temp_c
FROM {{weather_daily_facts}}
QUALIFY date_key = max(date_key) OVER (PARTITION BY province_name)
