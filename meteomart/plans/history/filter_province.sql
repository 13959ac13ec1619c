SELECT *
FROM weather_history
WHERE province_name = (
    SELECT province_name
    FROM weather_history
    WHERE province_name IS NOT NULL
    GROUP BY province_name
    ORDER BY count(*) DESC, province_name
    LIMIT 1
)
