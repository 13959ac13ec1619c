WITH copies AS MATERIALIZED (
    SELECT *, min(row_id) OVER same_hour AS first_id
    FROM {{present_history}}
    JOIN (SELECT row_id, daily_sunrise, daily_sunset FROM weather_history) USING (row_id)
    WHERE observed_at IS NOT NULL
    WINDOW same_hour AS (PARTITION BY province_name, observed_at)
    QUALIFY count(*) OVER same_hour > 1
), cells AS MATERIALIZED (
    SELECT *
    FROM (SELECT * EXCLUDE (daily_sunrise, daily_sunset) FROM copies)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (row_id, first_id, province_name, observed_at))))
    UNION ALL BY NAME
    SELECT row_id, first_id, province_name, observed_at, field, text
    FROM copies UNPIVOT INCLUDE NULLS (text FOR field IN (daily_sunrise, daily_sunset))
)
SELECT later.province_name, later.observed_at, later.row_id, later.field,
       kept.value AS kept_value, later.value AS revised_value, kept.text AS kept_text, later.text AS revised_text
FROM cells AS later
JOIN cells AS kept ON kept.row_id = later.first_id AND kept.field = later.field
WHERE kept.value IS DISTINCT FROM later.value OR kept.text IS DISTINCT FROM later.text
