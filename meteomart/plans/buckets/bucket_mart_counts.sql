SELECT bucket_name, source, is_complete,
       count(source) - count(observed_at) AS dropped_rows,
       count(observed_at) AS raw_rows,
       count(DISTINCT (province_name, observed_at::DATE)) FILTER (observed_at IS NOT NULL) AS fact_rows,
       count(DISTINCT (province_name, last_day(observed_at))) FILTER (observed_at IS NOT NULL) AS monthly_rows,
       count(DISTINCT [province_name]) FILTER (observed_at IS NOT NULL) AS provinces,
       min(observed_at)::DATE AS first_date,
       max(observed_at)::DATE AS last_date
FROM (SELECT DISTINCT bucket_name FROM bucket_files)
LEFT JOIN {{read_first_available}} USING (bucket_name)
GROUP BY bucket_name, source, is_complete
