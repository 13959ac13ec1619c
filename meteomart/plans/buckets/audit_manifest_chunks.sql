WITH entries AS (
    SELECT bucket_name,
           count(*) AS listed,
           count(*) - count(DISTINCT file_path) AS repeated,
           count(*) FILTER (modified_at IS NULL) AS absent,
           count(*) FILTER (modified_at IS NOT NULL AND coalesce(file_text, '') = '') AS unreadable,
           sum(records) AS records
    FROM {{listed_chunks}}
    LEFT JOIN bucket_files USING (bucket_name, file_path)
    LEFT JOIN (
        SELECT bucket_name, file_path, max(line_number) AS records FROM {{csv_lines}} GROUP BY ALL
    ) USING (bucket_name, file_path)
    GROUP BY bucket_name
)
SELECT bucket_name, manifest_path, total_chunks, total_rows,
       coalesce(listed, 0) AS listed_chunks,
       coalesce(repeated, 0) AS repeated_chunks,
       coalesce(absent, 0) AS absent_chunks,
       coalesce(unreadable, 0) AS unreadable_chunks,
       coalesce(records, 0)::BIGINT AS found_rows,
       listed_chunks = total_chunks AND found_rows = total_rows
           AND repeated_chunks = 0 AND absent_chunks = 0 AND unreadable_chunks = 0 AS is_complete
FROM {{newest_manifests}}
LEFT JOIN entries USING (bucket_name)
WHERE readable
