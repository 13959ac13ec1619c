SELECT bucket_name, unnest(chunk_paths) AS file_path, unnest(range(len(chunk_paths)))::INTEGER AS chunk_index
FROM {{newest_manifests}}
