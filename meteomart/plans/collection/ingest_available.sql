SELECT * FROM {{merge_history}}
