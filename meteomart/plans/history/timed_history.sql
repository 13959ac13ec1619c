SELECT * REPLACE (
    CASE WHEN regexp_full_match(observed_at, {{time_form}}) AND observed_at >= '0001'
         THEN try_cast(observed_at AS TIMESTAMP) END AS observed_at
)
FROM weather_history
