SELECT * FROM {{weather_daily_facts}} JOIN {{date_dim}} USING (date_key)
