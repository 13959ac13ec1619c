SELECT observed_at::DATE AS date_key, province_name, location_id,
       avg(temperature_2m) AS avg_temp_c,
       max(daily_temperature_2m_max) AS max_temp_c,
       min(daily_temperature_2m_min) AS min_temp_c,
       avg(relative_humidity_2m) AS avg_humidity_pct,
       sum(precipitation) AS total_precipitation_mm,
       avg(wind_speed_10m) AS avg_wind_speed,
       max(wind_gusts_10m) AS max_gust_speed,
       avg(cloud_cover) AS avg_cloud_cover_pct,
       avg(pressure_msl) AS avg_pressure_hpa,
       max(daily_weather_code) AS weather_code,
       count(*) AS record_count
FROM {{attach_location_id}}
GROUP BY ALL
