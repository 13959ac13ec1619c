WITH newest AS (
    SELECT bucket_name,
           count(*) FILTER (is_manifest) AS manifest_count,
           max(file_path) FILTER (is_manifest) AS manifest_path
    FROM (SELECT *, regexp_full_match(file_path, 'weather_data/metadata_[^/]*') AS is_manifest FROM bucket_files)
    GROUP BY bucket_name
), parsed AS (
    SELECT newest.*, CASE WHEN json_valid(file_text) THEN file_text::JSON END AS doc
    FROM newest
    LEFT JOIN bucket_files AS files ON files.bucket_name = newest.bucket_name AND file_path = manifest_path
)
SELECT bucket_name, manifest_count, manifest_path,
       coalesce(
           json_type(doc, '$.total_chunks') IN ('BIGINT', 'UBIGINT')
           AND json_type(doc, '$.total_rows') IN ('BIGINT', 'UBIGINT')
           AND json_type(doc, '$.chunks') = 'ARRAY'
           AND json_array_length(doc, '$.chunks')
               = len(list_filter(json_type(doc, '$.chunks[*].filename'), lambda kind: kind = 'VARCHAR')),
           false
       ) AS readable,
       CASE WHEN readable THEN (doc ->> 'total_chunks')::BIGINT END AS total_chunks,
       CASE WHEN readable THEN (doc ->> 'total_rows')::BIGINT END AS total_rows,
       CASE WHEN readable THEN doc ->> '$.chunks[*].filename' END AS chunk_paths
FROM parsed
