SELECT response_id, hours.entry_index, hours.province_name, weather_code, daily_weather_code,
       hours.* EXCLUDE (response_id, entry_index, province_name, weather_code, observed_at, date_key),
       days.* EXCLUDE (response_id, entry_index, province_name, daily_weather_code, date_key),
       observed_at
FROM {{decode_hourly}} AS hours
LEFT JOIN (
    SELECT *
    FROM {{decode_daily}}
    QUALIFY entry_index = min(entry_index) OVER (PARTITION BY response_id, date_key)
) AS days USING (response_id, date_key)
