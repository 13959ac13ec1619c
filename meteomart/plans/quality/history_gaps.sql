SELECT province_name,
       lag(date_key) OVER (PARTITION BY province_name ORDER BY date_key) + 1 AS gap_start,
       date_key - 1 AS gap_end,
       (date_key - gap_start)::INTEGER AS missing_days
FROM (SELECT DISTINCT province_name, observed_at::DATE AS date_key FROM {{drop_invalid_timestamps}})
WHERE province_name IS NOT NULL
QUALIFY missing_days > 0
