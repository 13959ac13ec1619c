SELECT * FROM {{weather_daily_facts}}
