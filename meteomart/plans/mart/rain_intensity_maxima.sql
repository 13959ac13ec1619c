WITH measured AS MATERIALIZED (
    SELECT province_name, observed_at, precipitation
    FROM {{merge_history}}
    WHERE province_name IS NOT NULL AND observed_at = date_trunc('hour', observed_at)
      AND NOT isnan(precipitation) AND precipitation >= 0
), spans AS (
    SELECT province_name, duration_hours, observed_at + to_hours(ahead) AS last_hour,
           round(sum(precipitation)::DECIMAL(18, 8), 2)::DOUBLE AS rain
    FROM measured, (SELECT duration_hours, unnest(range(duration_hours)) AS ahead
                    FROM unnest([1, 3, 6, 12, 24, 72]) AS durations (duration_hours))
    GROUP BY ALL
    HAVING count(*) = duration_hours
)
SELECT province_name, year(last_hour) AS year, duration_hours, count(*) AS spans, max(rain) AS max_rain_mm,
       first(last_hour ORDER BY rain DESC, last_hour) AS last_hour
FROM spans
GROUP BY ALL
