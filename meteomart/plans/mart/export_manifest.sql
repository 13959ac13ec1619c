WITH files AS (
    SELECT string_split(file_path, '/') AS parts,
           ['location_dim', 'date_dim', 'weather_daily_facts', 'weather_monthly_summary',
            'temperature_trends', 'rainfall_patterns'] AS known,
           list_position(list_transform(known, lambda name: name || '.' || parts[2]), parts[4]) AS position,
           size_bytes::HUGEINT * 100 // 1048576 AS whole,
           size_bytes::HUGEINT * 100 % 1048576 AS rest,
           whole + (rest > 524288 OR (rest = 524288 AND whole % 2 = 1))::INTEGER AS hundredths
    FROM export_files
), folders AS (
    SELECT parts[1] AS mart_name, parts[2] AS file_format, try_cast(parts[3] AS DATE) AS export_date, known,
           list(known[position] ORDER BY position) AS objects,
           list(hundredths / 100 ORDER BY position) AS sizes_mb,
           sum(hundredths) / 100 AS total_size_mb
    FROM files
    WHERE len(parts) = 4 AND parts[1] <> '' AND parts[2] IN ('parquet', 'csv') AND position IS NOT NULL
      AND regexp_full_match(parts[3], '\d{4}-\d\d-\d\d') AND parts[3] >= '0001' AND export_date IS NOT NULL
    GROUP BY ALL
)
SELECT mart_name, file_format, export_date, objects, sizes_mb,
       list_filter(known, lambda name: NOT list_contains(objects, name)) AS missing_objects, total_size_mb
FROM folders
