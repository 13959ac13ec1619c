SELECT run_date, province_name, block_start, block_end, outcome, stop_at, action FROM {{block_actions}}
