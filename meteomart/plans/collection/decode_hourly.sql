WITH entries AS (
    SELECT
        response_id,
        province_name,
        unnest(range(json_array_length(part, 'time')::BIGINT))::INTEGER AS entry_index,
        unnest((part -> 'time')::VARCHAR[]) AS observed_at,
        unnest((part -> 'temperature_2m')::DOUBLE[]) AS temperature_2m,
        unnest((part -> 'relative_humidity_2m')::DOUBLE[]) AS relative_humidity_2m,
        unnest((part -> 'dew_point_2m')::DOUBLE[]) AS dew_point_2m,
        unnest((part -> 'apparent_temperature')::DOUBLE[]) AS apparent_temperature,
        unnest((part -> 'pressure_msl')::DOUBLE[]) AS pressure_msl,
        unnest((part -> 'surface_pressure')::DOUBLE[]) AS surface_pressure,
        unnest((part -> 'precipitation')::DOUBLE[]) AS precipitation,
        unnest((part -> 'cloud_cover')::DOUBLE[]) AS cloud_cover,
        unnest((part -> 'cloud_cover_low')::DOUBLE[]) AS cloud_cover_low,
        unnest((part -> 'cloud_cover_mid')::DOUBLE[]) AS cloud_cover_mid,
        unnest((part -> 'cloud_cover_high')::DOUBLE[]) AS cloud_cover_high,
        unnest((part -> 'wind_speed_10m')::DOUBLE[]) AS wind_speed_10m,
        unnest((part -> 'wind_speed_100m')::DOUBLE[]) AS wind_speed_100m,
        unnest((part -> 'wind_direction_10m')::DOUBLE[]) AS wind_direction_10m,
        unnest((part -> 'wind_direction_100m')::DOUBLE[]) AS wind_direction_100m,
        unnest((part -> 'wind_gusts_10m')::DOUBLE[]) AS wind_gusts_10m,
        round_even(unnest((part -> 'weather_code')::DOUBLE[]), 0)::INTEGER AS weather_code,
        unnest((part -> 'shortwave_radiation')::DOUBLE[]) AS shortwave_radiation,
        unnest((part -> 'sunshine_duration')::DOUBLE[]) AS sunshine_duration,
        unnest((part -> 'et0_fao_evapotranspiration')::DOUBLE[]) AS et0_fao_evapotranspiration,
        unnest((part -> 'vapour_pressure_deficit')::DOUBLE[]) AS vapour_pressure_deficit
    FROM (SELECT *, try_cast(body AS JSON) -> 'hourly' AS part FROM {{usable_responses}})
), timed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(observed_at, {{time_form}}) AND observed_at >= '0001'
             THEN try_cast(observed_at AS TIMESTAMP) END AS observed_at
    )
    FROM entries
)
SELECT *, observed_at::DATE AS date_key FROM timed
