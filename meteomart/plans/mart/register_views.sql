SELECT location_id, province_name, year, month, season, avg_temperature, total_rainfall
FROM {{weather_monthly_summary}}
JOIN {{rainfall_patterns}} USING (province_name, year, month)
JOIN {{location_dim}} USING (province_name)
