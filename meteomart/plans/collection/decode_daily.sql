WITH entries AS (
    SELECT
        response_id,
        province_name,
        unnest(range(json_array_length(part, 'time')::BIGINT))::INTEGER AS entry_index,
        unnest((part -> 'time')::VARCHAR[]) AS date_key,
        round_even(unnest((part -> 'weather_code')::DOUBLE[]), 0)::INTEGER AS daily_weather_code,
        unnest((part -> 'temperature_2m_max')::DOUBLE[]) AS daily_temperature_2m_max,
        unnest((part -> 'temperature_2m_min')::DOUBLE[]) AS daily_temperature_2m_min,
        unnest((part -> 'temperature_2m_mean')::DOUBLE[]) AS daily_temperature_2m_mean,
        unnest((part -> 'apparent_temperature_max')::DOUBLE[]) AS daily_apparent_temperature_max,
        unnest((part -> 'apparent_temperature_min')::DOUBLE[]) AS daily_apparent_temperature_min,
        unnest((part -> 'apparent_temperature_mean')::DOUBLE[]) AS daily_apparent_temperature_mean,
        unnest((part -> 'precipitation_sum')::DOUBLE[]) AS daily_precipitation_sum,
        unnest((part -> 'precipitation_hours')::DOUBLE[]) AS daily_precipitation_hours,
        unnest((part -> 'daylight_duration')::DOUBLE[]) AS daily_daylight_duration,
        unnest((part -> 'sunshine_duration')::DOUBLE[]) AS daily_sunshine_duration,
        unnest((part -> 'shortwave_radiation_sum')::DOUBLE[]) AS daily_shortwave_radiation_sum,
        unnest((part -> 'wind_speed_10m_max')::DOUBLE[]) AS daily_wind_speed_10m_max,
        unnest((part -> 'wind_gusts_10m_max')::DOUBLE[]) AS daily_wind_gusts_10m_max,
        unnest((part -> 'wind_direction_10m_dominant')::DOUBLE[]) AS daily_wind_direction_10m_dominant,
        unnest((part -> 'relative_humidity_2m_mean')::DOUBLE[]) AS daily_relative_humidity_2m_mean,
        unnest((part -> 'dew_point_2m_mean')::DOUBLE[]) AS daily_dew_point_2m_mean,
        unnest((part -> 'cloud_cover_mean')::DOUBLE[]) AS daily_cloud_cover_mean,
        unnest((part -> 'surface_pressure_mean')::DOUBLE[]) AS daily_surface_pressure_mean,
        unnest((part -> 'et0_fao_evapotranspiration')::DOUBLE[]) AS daily_et0_fao_evapotranspiration,
        unnest((part -> 'sunrise')::VARCHAR[]) AS daily_sunrise,
        unnest((part -> 'sunset')::VARCHAR[]) AS daily_sunset
    FROM (SELECT *, try_cast(body AS JSON) -> 'daily' AS part FROM {{usable_responses}})
)
SELECT * REPLACE (
    CASE WHEN regexp_full_match(date_key, '\d{4}-\d\d-\d\d') AND date_key >= '0001'
         THEN try_cast(date_key AS DATE) END AS date_key,
    CASE WHEN regexp_full_match(daily_sunrise, {{time_form}}) AND daily_sunrise >= '0001'
         THEN strftime(try_cast(daily_sunrise AS TIMESTAMP), '%H:%M') END AS daily_sunrise,
    CASE WHEN regexp_full_match(daily_sunset, {{time_form}}) AND daily_sunset >= '0001'
         THEN strftime(try_cast(daily_sunset AS TIMESTAMP), '%H:%M') END AS daily_sunset
)
FROM entries
