SELECT *, row_number() OVER (ORDER BY province_name) AS location_id FROM locations
