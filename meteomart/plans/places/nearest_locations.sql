-- By brute force, which is only fit for checking small tables.
SELECT a.province_name,
       (row_number() OVER (PARTITION BY a.province_name ORDER BY distance_km, b.province_name))::INTEGER
           AS neighbour_rank,
       b.province_name AS neighbour_name,
       distance_km
FROM locations AS a
JOIN locations AS b ON a.province_name <> b.province_name,
LATERAL (
    SELECT round(2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    ))), 3) AS distance_km
)
QUALIFY neighbour_rank <= 3
