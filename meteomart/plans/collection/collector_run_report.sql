SELECT run_date,
       count(DISTINCT province_name) AS provinces,
       count(*) AS requests,
       count(*) FILTER (outcome = 'ok') AS ok_requests,
       count(*) FILTER (outcome = 'empty') AS empty_requests,
       count(*) FILTER (outcome = 'skipped') AS skipped_requests,
       count(*) FILTER (outcome = 'malformed') AS malformed_requests,
       count(*) FILTER (outcome = 'exhausted') AS exhausted_requests,
       sum(attempts)::BIGINT AS attempts,
       sum(min_wait_seconds)::BIGINT AS min_wait_seconds,
       count(DISTINCT province_name) FILTER (outcome IN ('exhausted', 'malformed')) AS stopped_provinces,
       stopped_provinces = 0 AS is_complete
FROM {{fetch_outcomes}}
GROUP BY run_date
