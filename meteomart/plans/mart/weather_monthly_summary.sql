SELECT year, month, province_name, num_days,
       round(COLUMNS(* EXCLUDE (year, month, province_name, num_days))::DECIMAL(18, 8), 2)::DOUBLE
FROM (
    SELECT year, month, province_name,
           count(*) AS num_days,
           avg(avg_temp_c) AS avg_temperature,
           max(max_temp_c) AS max_temperature,
           min(min_temp_c) AS min_temperature,
           avg(avg_humidity_pct) AS avg_humidity,
           sum(total_precipitation_mm) AS total_precipitation,
           avg(avg_wind_speed) AS avg_wind_speed,
           avg(avg_cloud_cover_pct) AS avg_cloud_cover
    FROM {{attach_calendar}}
    GROUP BY ALL
)
