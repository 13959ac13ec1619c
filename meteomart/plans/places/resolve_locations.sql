SELECT * FROM {{looked_up_names}} WHERE lat IS NOT NULL
