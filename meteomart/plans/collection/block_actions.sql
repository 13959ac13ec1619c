SELECT *, CASE WHEN block_start >= stop_at THEN 'retry' WHEN outcome = 'ok' THEN 'commit' ELSE 'drop' END AS action
FROM (
    SELECT *, min(block_start) FILTER (outcome IN ('exhausted', 'malformed'))
                  OVER (PARTITION BY run_date, province_name) AS stop_at
    FROM {{fetch_outcomes}}
)
