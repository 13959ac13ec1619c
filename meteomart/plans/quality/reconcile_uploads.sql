WITH uploaded AS (
    SELECT bucket_name, province_name, observed_at, list_value(*COLUMNS('^field_')) AS stated
    FROM (
        SELECT bucket_name, province_name, observed_at,
               COLUMNS(* EXCLUDE (
                   bucket_name, file_path, chunk_index, record_number, source, is_complete, province_name, observed_at
               ))::VARCHAR AS "field_\0"
        FROM {{read_first_available}}
    )
), first_rows AS (
    SELECT province_name, observed_at, list_value(*COLUMNS('^field_')) AS kept
    FROM (
        SELECT province_name, observed_at,
               COLUMNS(* EXCLUDE (row_id, province_name, observed_at))::VARCHAR AS "field_\0"
        FROM {{dedupe_keep_first}}
    )
), findings AS (
    SELECT bucket_name,
           CASE WHEN province_name IS NULL OR observed_at IS NULL THEN 'unkeyed'
                WHEN kept IS NULL THEN 'unstored'
                WHEN list_bool_or([
                    stated[i] IS NOT NULL AND stated[i] IS DISTINCT FROM kept[i]
                    AND list_sort([stated[i], kept[i]]) IS DISTINCT FROM ['-0.0', '0.0'] FOR i IN range(1, 44)
                ]) THEN 'differing'
                ELSE 'matching' END AS finding
    FROM uploaded
    LEFT JOIN first_rows USING (province_name, observed_at)
)
SELECT bucket_name, count(*) AS uploaded_rows,
       count(*) FILTER (finding = 'matching') AS matching_rows,
       count(*) FILTER (finding = 'differing') AS differing_rows,
       count(*) FILTER (finding = 'unstored') AS unstored_rows,
       count(*) FILTER (finding = 'unkeyed') AS unkeyed_rows
FROM findings
GROUP BY bucket_name
