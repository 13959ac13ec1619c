WITH steps AS (
    SELECT province_name, observed_at, temperature_2m,
           date_diff('hour', lag(observed_at) OVER in_time_order, observed_at) AS step,
           lag(temperature_2m) OVER in_time_order AS previous
    FROM {{dedupe_keep_first}}
    WHERE province_name IS NOT NULL AND observed_at = date_trunc('hour', observed_at)
      AND NOT isnan(temperature_2m) AND temperature_2m BETWEEN -90 AND 60
    WINDOW in_time_order AS (PARTITION BY province_name ORDER BY observed_at)
)
SELECT province_name, observed_at - to_hours(hours_back) AS observed_at,
       round((temperature_2m + (previous - temperature_2m) * hours_back / step)::DECIMAL(18, 8), 2)::DOUBLE
           AS temperature_2m,
       (step - 1)::INTEGER AS hole_hours
FROM (SELECT *, unnest(range(1, step)) AS hours_back FROM steps WHERE step <= 6)
