SELECT province_name, weather_code, daily_weather_code,
       * EXCLUDE (province_name, weather_code, daily_weather_code, observed_at),
       observed_at
FROM weather_history
