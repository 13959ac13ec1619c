WITH cells AS (
    SELECT * FROM {{csv_cells}} WHERE ends_with(file_path, '.csv')
), judged AS (
    SELECT bucket_name, file_path, column_index,
           line_number <= 100 AS sampled,
           regexp_full_match(field, {{number_form}}) AS is_number,
           (regexp_full_match(field, {{time_form}}) OR regexp_full_match(field, '\d{4}-\d\d-\d\d'))
               AND field >= '0001' AND try_cast(field AS TIMESTAMP) IS NOT NULL AS is_time
    FROM cells
    WHERE line_number > 0 AND field NOT IN ('', 'NaN')
)
SELECT bucket_name, file_path, column_index, field AS column_label,
       CASE WHEN bool_and(is_number) FILTER (sampled) IS NOT FALSE THEN 'NUMERIC'
            WHEN bool_and(is_time) FILTER (sampled) THEN 'TIMESTAMP'
            ELSE 'TEXT' END AS sample_type,
       CASE WHEN bool_and(is_number) IS NOT FALSE THEN 'NUMERIC'
            WHEN bool_and(is_time) THEN 'TIMESTAMP'
            ELSE 'TEXT' END AS full_type,
       count(is_number) AS values_seen
FROM (SELECT * FROM cells WHERE line_number = 0)
LEFT JOIN judged USING (bucket_name, file_path, column_index)
GROUP BY bucket_name, file_path, column_index, field
