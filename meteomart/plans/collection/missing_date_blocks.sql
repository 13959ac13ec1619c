SELECT province_name, lat, lon, block_start, least(block_start + 365, as_of - 1) AS block_end
FROM (
    SELECT *, unnest(range(start_date, as_of, INTERVAL 366 DAYS))::DATE AS block_start
    FROM (SELECT *, (SELECT max(run_date) FROM archive_responses) AS as_of FROM {{resume_dates}})
)
