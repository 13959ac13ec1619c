SELECT row_number() OVER (ORDER BY province_name NULLS LAST) AS location_id, province_name, record_count
FROM (SELECT province_name, count(*) AS record_count FROM {{drop_invalid_timestamps}} GROUP BY ALL)
