SELECT response_id, province_name, block_start, block_end,
       24 * (block_end - block_start + 1) AS asked_hours,
       count(DISTINCT hour) FILTER (hour::DATE BETWEEN block_start AND block_end) AS answered_hours
FROM {{usable_responses}}
LEFT JOIN (
    SELECT response_id, date_trunc('hour', observed_at) AS hour
    FROM (
        UNPIVOT {{decode_hourly}}
        ON COLUMNS(* EXCLUDE (response_id, province_name, entry_index, observed_at, date_key))
    )
) USING (response_id)
GROUP BY response_id, province_name, block_start, block_end
HAVING answered_hours < asked_hours
