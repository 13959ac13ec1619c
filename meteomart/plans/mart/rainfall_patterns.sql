SELECT year, month, season, province_name,
       count(*) AS num_days,
       round(sum(total_precipitation_mm)::DECIMAL(18, 8), 2)::DOUBLE AS total_rainfall,
       round(avg(total_precipitation_mm)::DECIMAL(18, 8), 2)::DOUBLE AS avg_daily_rainfall,
       count(*) FILTER (total_precipitation_mm > 0) AS rainy_days,
       round((100::DOUBLE * rainy_days / num_days)::DECIMAL(18, 8), 2)::DOUBLE AS rainy_days_pct
FROM {{attach_calendar}}
GROUP BY year, month, season, province_name
