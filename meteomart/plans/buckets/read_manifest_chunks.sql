SELECT *
FROM {{listed_chunks}}
JOIN (SELECT bucket_name, is_complete FROM {{audit_manifest_chunks}}) USING (bucket_name)
JOIN {{csv_history_rows}} USING (bucket_name, file_path)
