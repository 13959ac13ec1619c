SELECT province_name, year, month,
       CASE grouping(province_name, month) WHEN 1 THEN 'province' WHEN 2 THEN 'month' ELSE 'overall' END AS scope,
       count(*) AS num_days,
       round(avg(avg_temp_c)::DECIMAL(18, 8), 2)::DOUBLE AS avg_temperature,
       round(sum(total_precipitation_mm)::DECIMAL(18, 8), 2)::DOUBLE AS total_precipitation,
       count(*) FILTER (total_precipitation_mm > 0) AS rainy_days
FROM {{attach_calendar}}
GROUP BY GROUPING SETS ((province_name), (year, month), ())
HAVING count(*) > 0
