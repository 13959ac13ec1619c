SELECT province_name, lat, lon, last_date, coalesce(last_date + 1, DATE '2000-01-01') AS start_date
FROM locations
LEFT JOIN {{high_water_marks}} USING (province_name)
