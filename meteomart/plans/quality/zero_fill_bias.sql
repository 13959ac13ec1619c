SELECT year(date_key) AS year, month(date_key) AS month, province_name,
       sum(missing)::BIGINT AS missing_readings,
       round(avg(with_zeros)::DECIMAL(18, 8), 2)::DOUBLE AS avg_temperature,
       round(avg(present)::DECIMAL(18, 8), 2)::DOUBLE AS avg_present_temperature,
       round((avg(with_zeros) - avg(present))::DECIMAL(18, 8), 2)::DOUBLE AS bias
FROM (
    SELECT province_name, observed_at::DATE AS date_key, count(*) - count(temperature_2m) AS missing,
           avg(coalesce(temperature_2m, 0)) AS with_zeros, avg(temperature_2m) AS present
    FROM {{present_history}}
    WHERE observed_at IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
HAVING missing_readings > 0
