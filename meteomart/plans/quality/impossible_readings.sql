SELECT province_name, observed_at, field, value
FROM (
    UNPIVOT {{present_history}}
    ON COLUMNS(* EXCLUDE (row_id, province_name, observed_at)) INTO NAME field VALUE value
)
JOIN (VALUES
    ('weather_code', 0, 99),
    ('temperature_2m', -90, 60),
    ('relative_humidity_2m', 0, 100),
    ('dew_point_2m', -100, 40),
    ('apparent_temperature', -110, 85),
    ('pressure_msl', 850, 1090),
    ('surface_pressure', 300, 1090),
    ('precipitation', 0, 420),
    ('cloud_cover', 0, 100),
    ('cloud_cover_low', 0, 100),
    ('cloud_cover_mid', 0, 100),
    ('cloud_cover_high', 0, 100),
    ('wind_speed_10m', 0, 115),
    ('wind_speed_100m', 0, 150),
    ('wind_direction_10m', 0, 360),
    ('wind_direction_100m', 0, 360),
    ('wind_gusts_10m', 0, 115),
    ('shortwave_radiation', 0, 1500),
    ('sunshine_duration', 0, 3600),
    ('et0_fao_evapotranspiration', 0, 3),
    ('vapour_pressure_deficit', 0, 20)
) AS possible (field, low, high) USING (field)
WHERE value < low OR value > high
