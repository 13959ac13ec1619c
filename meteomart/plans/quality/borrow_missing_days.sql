WITH days AS (
    SELECT * RENAME (province_name AS neighbour_name)
    FROM {{measured_days}}
    WHERE coalesce(avg_temp_c, total_precipitation_mm) IS NOT NULL
), offers AS (
    SELECT *
    FROM {{nearest_locations}}
    JOIN days USING (neighbour_name)
    QUALIFY neighbour_rank = min(neighbour_rank) OVER (PARTITION BY province_name, date_key)
)
SELECT province_name, date_key, neighbour_name AS donor_name, distance_km, avg_temp_c, total_precipitation_mm
FROM (
    SELECT province_name, unnest(generate_series(gap_start, gap_end, INTERVAL 1 DAY))::DATE AS date_key
    FROM {{history_gaps}}
)
LEFT JOIN offers USING (province_name, date_key)
