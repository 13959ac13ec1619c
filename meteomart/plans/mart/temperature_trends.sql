SELECT date_key, year, month, province_name, avg_temp_c,
       round((avg(avg_temp_c) OVER recent)::DECIMAL(18, 8), 2)::DOUBLE AS temp_30day_ma,
       max_temp_c, min_temp_c,
       round((avg(total_precipitation_mm) OVER recent)::DECIMAL(18, 8), 2)::DOUBLE AS precip_30day_ma
FROM {{attach_calendar}}
WINDOW recent AS (PARTITION BY province_name ORDER BY date_key ROWS 29 PRECEDING)
