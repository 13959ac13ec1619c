SELECT * EXCLUDE (row_id, run_date, block_start, block_end, entry_index)
FROM {{union_batches}}
WHERE observed_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY province_name, observed_at
    ORDER BY row_id NULLS LAST, run_date, block_start, block_end, entry_index
) = 1
