WITH merged AS MATERIALIZED (SELECT DISTINCT province_name, observed_at::DATE AS day FROM {{merge_history}}),
starts AS MATERIALIZED (
    SELECT province_name, start_date, greatest(start_date, max(day) + 1) AS next_start
    FROM {{resume_dates}}
    LEFT JOIN merged USING (province_name)
    GROUP BY province_name, start_date
), due AS (
    SELECT province_name, unnest(generate_series(start_date, last_run - 1, INTERVAL 1 DAY))::DATE AS day
    FROM starts, (SELECT max(run_date) AS last_run FROM archive_responses)
), asked AS (
    SELECT DISTINCT province_name, unnest(generate_series(block_start, block_end, INTERVAL 1 DAY))::DATE AS day
    FROM archive_responses
)
SELECT province_name, start_date, next_start, count(day) AS due_days,
       count(day) FILTER (was_asked IS NULL) AS unasked_days,
       count(day) FILTER (has_row) AS collected_days,
       count(day) FILTER (has_row IS NULL AND day < next_start) AS lost_days,
       count(day) FILTER (has_row IS NULL AND day >= next_start) AS pending_days
FROM starts
LEFT JOIN due USING (province_name)
LEFT JOIN (SELECT *, true AS was_asked FROM asked) USING (province_name, day)
LEFT JOIN (SELECT *, true AS has_row FROM merged) USING (province_name, day)
GROUP BY province_name, start_date, next_start
