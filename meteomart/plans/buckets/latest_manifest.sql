SELECT * EXCLUDE (chunk_paths), len(chunk_paths) AS listed_chunks FROM {{newest_manifests}}
