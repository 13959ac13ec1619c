WITH merged AS MATERIALIZED {{merge_history}}, old AS MATERIALIZED {{published_rows}}, new AS MATERIALIZED (
    WITH weather_history AS MATERIALIZED (
        SELECT row_number() OVER () AS row_id, * REPLACE (observed_at::VARCHAR AS observed_at) FROM merged
    )
    SELECT * FROM {{published_rows}}
), compared AS (
    SELECT object_name, old.numbers AS was, new.numbers AS now,
           was IS NULL OR list_bool_or([
               was[i] IS DISTINCT FROM now[i] AND coalesce(abs(was[i] - now[i]) > 1e-6, true)
               FOR i IN range(1, len(now) + 1)
           ]) AS differs
    FROM old
    FULL JOIN new USING (object_name, labels)
)
SELECT file_format, object_name, count(was) AS rows_before, count(now) AS rows_after,
       count(now) FILTER (differs) AS changed_rows
FROM compared, unnest(['parquet', 'csv']) AS formats (file_format)
GROUP BY ALL
