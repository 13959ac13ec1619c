SELECT count(*) AS raw_weather_rows,
       count(DISTINCT (province_name, observed_at::DATE)) AS daily_facts_rows,
       count(DISTINCT [province_name]) AS provinces,
       min(observed_at)::DATE AS first_date,
       max(observed_at)::DATE AS last_date
FROM {{drop_invalid_timestamps}}
