WITH hours AS MATERIALIZED (
    SELECT province_name, observed_at, temperature_2m FROM {{merge_history}} WHERE province_name IS NOT NULL
), days AS (
    SELECT province_name, observed_at::DATE AS date_key, avg(temperature_2m) AS temperature
    FROM hours
    WHERE observed_at::TIME IN ('00:00', '06:00', '12:00', '18:00') AND NOT isnan(temperature_2m)
    GROUP BY ALL
    HAVING count(*) = 4
), months AS (
    SELECT province_name, year(date_key) AS year, month(date_key) AS month, avg(temperature) AS temperature
    FROM days
    GROUP BY ALL
    HAVING count(*) >= 15
), trends AS (
    SELECT province_name, count(*) AS slopes,
           10 * median((later.temperature - earlier.temperature) / (later.year - earlier.year)) AS trend
    FROM months AS earlier
    JOIN months AS later USING (province_name, month)
    WHERE later.year > earlier.year
    GROUP BY ALL
)
SELECT province_name, coalesce(months_used, 0) AS months_used, coalesce(slopes, 0) AS slopes,
       round(trend::DECIMAL(18, 8), 3)::DOUBLE AS trend_c_per_decade
FROM (SELECT DISTINCT province_name FROM hours)
LEFT JOIN (SELECT province_name, count(*) AS months_used FROM months GROUP BY ALL) USING (province_name)
LEFT JOIN trends USING (province_name)
