SELECT time_bucket(INTERVAL 15 MINUTES, received_at) AS period_start,
       count(*) AS calls,
       count(*) FILTER (http_status = 200) AS succeeded,
       count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status IN (500, 502, 503, 504)) AS server_errors,
       count(*) FILTER (http_status IS NULL) AS connection_errors,
       calls - succeeded - rate_limited - server_errors - connection_errors AS refused,
       100::DOUBLE * rate_limited / calls AS rate_limited_pct
FROM (
    SELECT DISTINCT run_date, province_name, block_start, block_end, received_at, http_status
    FROM archive_responses
)
GROUP BY period_start
