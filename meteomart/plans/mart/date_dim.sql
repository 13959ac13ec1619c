SELECT date_key, year(date_key) AS year, month(date_key) AS month, day(date_key) AS day,
       quarter(date_key) AS quarter, weekofyear(date_key) AS week_number, isodow(date_key) % 7 AS day_of_week,
       CASE WHEN month(date_key) IN (5, 6, 7, 8, 9) THEN 'Mưa'
            WHEN month(date_key) IN (11, 12, 1, 2) THEN 'Khô'
            WHEN month(date_key) IN (3, 4, 10) THEN 'Chuyển tiếp' END AS season
FROM (SELECT DISTINCT observed_at::DATE AS date_key FROM {{drop_invalid_timestamps}})
