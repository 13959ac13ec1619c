WITH days AS MATERIALIZED {{measured_days}}, pairs AS (
    SELECT own.province_name, own.date_key, own.avg_temp_c, neighbour_name,
           own.avg_temp_c - other.avg_temp_c AS difference
    FROM days AS own
    JOIN {{nearest_locations}} USING (province_name)
    JOIN days AS other ON other.province_name = neighbour_name AND other.date_key = own.date_key
    WHERE difference IS NOT NULL
), shifted AS (
    SELECT *, difference - median(difference) OVER month_of_pair AS excess
    FROM pairs
    WINDOW month_of_pair AS (PARTITION BY province_name, neighbour_name, year(date_key), month(date_key))
)
SELECT province_name, date_key, round(max(avg_temp_c)::DECIMAL(18, 8), 2)::DOUBLE AS avg_temp_c,
       count(*) AS neighbours,
       CASE WHEN count(DISTINCT sign(excess)) > 1 THEN 0
            ELSE round(arg_min(excess, abs(excess))::DECIMAL(18, 8), 2)::DOUBLE END AS deviation,
       abs(deviation) > 5 AS is_outlier
FROM shifted
GROUP BY province_name, date_key
HAVING neighbours >= 2
