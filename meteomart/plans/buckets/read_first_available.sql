WITH from_chunks AS {{read_manifest_chunks}}
SELECT bucket_name, file_path, chunk_index, is_complete, 'chunks' AS source,
       * EXCLUDE (bucket_name, file_path, chunk_index, is_complete)
FROM from_chunks
UNION ALL BY NAME
SELECT *, true AS is_complete, 'csv' AS source
FROM {{csv_history_rows}}
WHERE file_path = 'data.csv' AND bucket_name NOT IN (SELECT bucket_name FROM from_chunks)
