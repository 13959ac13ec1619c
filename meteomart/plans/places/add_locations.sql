SELECT province_name, lat, lon, 'saved' AS status FROM locations
UNION ALL
SELECT province_name, lat, lon, CASE WHEN lat IS NULL THEN 'not_found' ELSE 'added' END
FROM {{looked_up_names}}
WHERE province_name NOT IN (SELECT province_name FROM locations)
