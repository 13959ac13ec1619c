WITH quarters AS (
    SELECT province_name, observed_at::DATE AS date_key,
           avg(temperature_2m) FILTER (on_the_hour AND temperature_2m BETWEEN -90 AND 60) AS temperature,
           sum(precipitation) FILTER (on_the_hour AND precipitation BETWEEN 0 AND 420) AS rain,
           count(*) FILTER (on_the_hour AND precipitation BETWEEN 0 AND 420) AS hours
    FROM (SELECT *, observed_at = date_trunc('hour', observed_at) AS on_the_hour FROM {{present_history}})
    WHERE province_name IS NOT NULL AND row_id IN (SELECT row_id FROM {{dedupe_keep_first}})
    GROUP BY province_name, date_key, hour(observed_at) // 6
)
SELECT province_name, date_key,
       CASE WHEN count(temperature) = 4 THEN avg(temperature) END AS avg_temp_c,
       CASE WHEN count(rain) = 4 THEN sum(6 * rain / hours) END AS total_precipitation_mm,
       sum(rain) AS measured_rain_mm, sum(hours)::BIGINT AS rain_hours
FROM quarters
GROUP BY ALL
