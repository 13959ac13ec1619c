WITH days AS (
    SELECT province_name, observed_at::DATE AS date_key,
           count(DISTINCT hour(observed_at)) FILTER (reading IS NOT NULL) AS hours
    FROM (
        SELECT province_name, observed_at,
               coalesce(*COLUMNS(lambda name: name !~ 'daily_.*|row_id|province_name|observed_at')) AS reading
        FROM {{present_history}}
    )
    WHERE observed_at IS NOT NULL
    GROUP BY ALL
), wanted AS (
    SELECT province_name, unnest(generate_series(DATE '2000-01-01', max(date_key), INTERVAL 1 DAY))::DATE AS date_key
    FROM days
    GROUP BY province_name
    EXCEPT
    SELECT province_name, date_key FROM days WHERE hours = 24
), runs AS (
    SELECT *, date_key - (row_number() OVER (PARTITION BY province_name ORDER BY date_key))::INTEGER AS run
    FROM wanted
)
SELECT province_name, lat, lon, min(date_key) AS block_start, max(date_key) AS block_end
FROM (SELECT *, (row_number() OVER (PARTITION BY province_name, run ORDER BY date_key) - 1) // 366 AS block FROM runs)
JOIN locations USING (province_name)
GROUP BY province_name, lat, lon, run, block
