WITH days AS (
    SELECT *, measured_rain_mm > 0 AS is_rainy FROM {{measured_days}} WHERE is_rainy OR rain_hours = 24
), changes AS (
    SELECT *, coalesce(lag(date_key) OVER by_date <> date_key - 1 OR lag(is_rainy) OVER by_date <> is_rainy, true)
                  AS starts_spell
    FROM days
    WINDOW by_date AS (PARTITION BY province_name ORDER BY date_key)
)
SELECT province_name, is_rainy, first_date, max(date_key) AS last_date, count(*) AS num_days,
       sum(rain_hours)::BIGINT AS rain_hours, round(sum(measured_rain_mm)::DECIMAL(18, 8), 2)::DOUBLE AS total_rainfall
FROM (
    SELECT *, max(date_key) FILTER (starts_spell) OVER (PARTITION BY province_name ORDER BY date_key) AS first_date
    FROM changes
)
GROUP BY ALL
