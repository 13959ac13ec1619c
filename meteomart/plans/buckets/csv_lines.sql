SELECT bucket_name, file_path, unnest(range(len(lines))) AS line_number, unnest(lines) AS line
FROM (
    SELECT *, list_filter(
        regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', '') || chr(10), '\r?\n'),
        lambda line: line <> ''
    ) AS lines
    FROM bucket_files
)
