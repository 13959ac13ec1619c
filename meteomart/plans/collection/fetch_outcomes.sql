WITH numbered AS (
    SELECT * EXCLUDE (body),
           row_number() OVER (
               PARTITION BY run_date, province_name, block_start, block_end ORDER BY response_id
           ) AS n,
           CASE WHEN http_status IS NULL THEN 10
                WHEN http_status = 429 THEN 60
                WHEN http_status IN (500, 502, 503, 504) THEN 20
                ELSE 0 END AS step
    FROM archive_responses
    QUALIFY n <= 6
), made AS (
    SELECT *, sum(step * n) OVER (request ORDER BY n) AS waited
    FROM numbered
    WINDOW request AS (PARTITION BY run_date, province_name, block_start, block_end)
    QUALIFY n = coalesce(min(n) FILTER (step = 0) OVER request, max(n) OVER request)
)
SELECT run_date, made.province_name, block_start, block_end,
       CASE WHEN step > 0 THEN 'exhausted'
            WHEN http_status <> 200 THEN 'skipped'
            WHEN verdict IN ('ok', 'empty') THEN verdict
            ELSE 'malformed' END AS outcome,
       n::INTEGER AS attempts,
       CASE WHEN step = 0 THEN response_id END AS response_id,
       CASE WHEN step = 0 THEN http_status END AS http_status,
       waited::BIGINT AS min_wait_seconds
FROM made
LEFT JOIN {{validate_responses}} USING (response_id)
