SELECT province_name FROM {{looked_up_names}} WHERE lat IS NULL
