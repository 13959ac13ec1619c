SELECT bucket_name, file_path, modified_at, strlen(file_text) AS size_bytes
FROM bucket_files
ANTI JOIN {{listed_chunks}} USING (bucket_name, file_path)
WHERE starts_with(file_path, 'weather_data/chunk_') AND ends_with(file_path, '.csv')
  AND bucket_name IN (SELECT bucket_name FROM {{newest_manifests}} WHERE readable)
