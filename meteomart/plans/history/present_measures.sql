SELECT CASE WHEN NOT isnan(COLUMNS(*)) THEN COLUMNS(*) END
FROM (SELECT * EXCLUDE (province_name, daily_sunrise, daily_sunset, observed_at) FROM weather_history)
