WITH months AS (
    SELECT year(date_key) AS year, month(date_key) AS month, province_name, count(*) AS num_days,
           sum(rain_hours)::BIGINT AS rain_hours,
           avg(avg_temp_c) AS temperature, 24 * sum(measured_rain_mm) / sum(rain_hours) AS rain
    FROM {{measured_days}}
    GROUP BY ALL
)
SELECT this.year, month, province_name, this.num_days, this.rain_hours, count(earlier.year) AS years_compared,
       round(this.temperature::DECIMAL(18, 8), 2)::DOUBLE AS avg_temperature,
       round((this.temperature - avg(earlier.temperature))::DECIMAL(18, 8), 2)::DOUBLE AS temperature_anomaly,
       round(this.rain::DECIMAL(18, 8), 2)::DOUBLE AS avg_daily_rainfall,
       round((this.rain - avg(earlier.rain))::DECIMAL(18, 8), 2)::DOUBLE AS rainfall_anomaly
FROM months AS this
LEFT JOIN (SELECT * RENAME (province_name AS place, month AS same_month) FROM months) AS earlier
    ON place = province_name AND same_month = month AND this.year - earlier.year BETWEEN 1 AND 30
GROUP BY this.year, month, province_name, this.num_days, this.rain_hours, this.temperature, this.rain
