SELECT bucket_name, file_path, line_number, column_index,
       CASE WHEN starts_with(raw, ',"') THEN replace(regexp_replace(raw, '^,"((?:[^"]|"")*)"?', '\1'), '""', '"')
            ELSE raw[2:] END AS field
FROM (
    SELECT * EXCLUDE (fields), unnest(range(len(fields)))::INTEGER AS column_index, unnest(fields) AS raw
    FROM (
        SELECT * EXCLUDE (line), regexp_extract_all(',' || line, ',("([^"]|"")*"?)?[^,]*') AS fields
        FROM {{csv_lines}}
    )
)
