WITH answers AS (
    SELECT response_id, province_name, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM archive_responses
    WHERE http_status = 200
), judged AS (
    SELECT *, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN json_type(doc, '$.hourly.time') IS DISTINCT FROM 'ARRAY'
          OR json_type(doc, '$.daily.time') IS DISTINCT FROM 'ARRAY' THEN 'missing_section'
        WHEN list_bool_or(list_transform(
            json_extract(doc -> 'hourly', [
                'temperature_2m', 'relative_humidity_2m', 'dew_point_2m', 'apparent_temperature',
                'pressure_msl', 'surface_pressure', 'precipitation', 'cloud_cover', 'cloud_cover_low',
                'cloud_cover_mid', 'cloud_cover_high', 'wind_speed_10m', 'wind_speed_100m',
                'wind_direction_10m', 'wind_direction_100m', 'wind_gusts_10m', 'weather_code',
                'shortwave_radiation', 'sunshine_duration', 'et0_fao_evapotranspiration',
                'vapour_pressure_deficit'
            ]),
            lambda entries: json_type(entries) = 'ARRAY'
                        AND json_array_length(entries) <> json_array_length(doc, '$.hourly.time')
        )) OR list_bool_or(list_transform(
            json_extract(doc -> 'daily', [
                'weather_code', 'temperature_2m_max', 'temperature_2m_min', 'temperature_2m_mean',
                'apparent_temperature_max', 'apparent_temperature_min', 'apparent_temperature_mean',
                'precipitation_sum', 'precipitation_hours', 'daylight_duration', 'sunshine_duration',
                'shortwave_radiation_sum', 'wind_speed_10m_max', 'wind_gusts_10m_max',
                'wind_direction_10m_dominant', 'relative_humidity_2m_mean', 'dew_point_2m_mean',
                'cloud_cover_mean', 'surface_pressure_mean', 'et0_fao_evapotranspiration', 'sunrise',
                'sunset'
            ]),
            lambda entries: json_type(entries) = 'ARRAY'
                        AND json_array_length(entries) <> json_array_length(doc, '$.daily.time')
        )) THEN 'ragged'
        WHEN json_array_length(doc, '$.hourly.time') = 0 THEN 'empty'
        ELSE 'ok'
    END AS verdict
    FROM answers
)
SELECT response_id, province_name, verdict,
       json_array_length(doc, '$.hourly.time')::INTEGER AS hourly_entries,
       json_array_length(doc, '$.daily.time')::INTEGER AS daily_entries,
       len(list_filter(
           doc ->> '$.hourly.time[*]',
           lambda text: (
               regexp_full_match(text, {{time_form}}) AND text >= '0001'
               AND try_cast(text AS TIMESTAMP) IS NOT NULL
           ) IS NOT TRUE
       ))::INTEGER AS invalid_times
FROM (SELECT * REPLACE (CASE WHEN verdict IN ('ok', 'empty') THEN doc END AS doc) FROM judged)
