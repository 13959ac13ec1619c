WITH hours AS MATERIALIZED (
    SELECT * EXCLUDE (row_id, observed_at), observed_at::DATE AS date_key
    FROM {{present_history}}
    WHERE row_id IN (SELECT row_id FROM {{dedupe_keep_first}}) AND observed_at = date_trunc('hour', observed_at)
), cells AS MATERIALIZED (
    UNPIVOT hours ON COLUMNS(* EXCLUDE (province_name, date_key)) INTO NAME name VALUE value
), rules (field, name, rule, tolerance) AS (VALUES
    ('daily_weather_code', 'weather_code', 'max', 0),
    ('daily_temperature_2m_max', 'temperature_2m', 'max', 0.1),
    ('daily_temperature_2m_min', 'temperature_2m', 'min', 0.1),
    ('daily_temperature_2m_mean', 'temperature_2m', 'mean', 0.1),
    ('daily_apparent_temperature_max', 'apparent_temperature', 'max', 0.1),
    ('daily_apparent_temperature_min', 'apparent_temperature', 'min', 0.1),
    ('daily_apparent_temperature_mean', 'apparent_temperature', 'mean', 0.1),
    ('daily_precipitation_sum', 'precipitation', 'sum', 1.25),
    ('daily_precipitation_hours', 'precipitation', 'hours above 0', 0),
    ('daily_sunshine_duration', 'sunshine_duration', 'sum', 12.5),
    ('daily_shortwave_radiation_sum', 'shortwave_radiation', 'megajoules', 0.05),
    ('daily_wind_speed_10m_max', 'wind_speed_10m', 'max', 0.1),
    ('daily_wind_gusts_10m_max', 'wind_gusts_10m', 'max', 0.1),
    ('daily_relative_humidity_2m_mean', 'relative_humidity_2m', 'mean', 1),
    ('daily_dew_point_2m_mean', 'dew_point_2m', 'mean', 0.1),
    ('daily_cloud_cover_mean', 'cloud_cover', 'mean', 1),
    ('daily_surface_pressure_mean', 'surface_pressure', 'mean', 0.1),
    ('daily_et0_fao_evapotranspiration', 'et0_fao_evapotranspiration', 'sum', 0.13)
), winds AS (
    SELECT province_name, date_key, sum(wind_speed_10m) AS run,
           sum(wind_speed_10m * sin(radians(wind_direction_10m))) AS east,
           sum(wind_speed_10m * cos(radians(wind_direction_10m))) AS north
    FROM hours
    GROUP BY ALL
    HAVING count(wind_speed_10m + wind_direction_10m) = 24
), derived AS (
    SELECT province_name, date_key, field, tolerance,
           CASE rule WHEN 'max' THEN max(value) WHEN 'min' THEN min(value) WHEN 'mean' THEN avg(value)
                     WHEN 'sum' THEN sum(value) WHEN 'megajoules' THEN sum(value) * 3600 / 1e6
                     ELSE count(*) FILTER (value > 0) END AS unrounded
    FROM cells
    JOIN rules USING (name)
    GROUP BY province_name, date_key, field, rule, tolerance
    HAVING count(*) = 24
    UNION ALL
    SELECT province_name, date_key, 'daily_wind_direction_10m_dominant', 5,
           degrees(atan2(east, north)) + CASE WHEN east < 0 THEN 360 ELSE 0 END
    FROM winds
    WHERE sqrt(east * east + north * north) > run / 2
)
SELECT DISTINCT derived.province_name, derived.date_key, field, value AS stated_value,
       round(unrounded::DECIMAL(18, 8), 2)::DOUBLE AS hourly_value
FROM derived
JOIN cells
    ON cells.province_name IS NOT DISTINCT FROM derived.province_name AND cells.date_key = derived.date_key
    AND name = field
WHERE round(abs(stated_value - hourly_value)::DECIMAL(18, 8), 2) > tolerance
  AND (field NOT LIKE '%dominant' OR round(abs(360 - abs(stated_value - hourly_value))::DECIMAL(18, 8), 2) > tolerance)
