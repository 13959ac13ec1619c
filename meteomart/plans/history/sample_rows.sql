SELECT * FROM weather_history ORDER BY row_id LIMIT 100
