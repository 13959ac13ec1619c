SELECT stray.province_name, min(locations.province_name) AS saved_name, record_count
FROM (
    SELECT province_name, count(*) AS record_count
    FROM weather_history
    WHERE province_name IS NOT NULL AND province_name NOT IN (SELECT province_name FROM locations)
    GROUP BY ALL
) AS stray
LEFT JOIN locations
       ON lower(nfc_normalize(trim(regexp_replace(stray.province_name, '[\s\p{Z}]+', ' ', 'g'))))
        = lower(nfc_normalize(trim(regexp_replace(locations.province_name, '[\s\p{Z}]+', ' ', 'g'))))
GROUP BY ALL
