SELECT province_name, hours.* EXCLUDE (province_name), location_id
FROM {{clean_history}} AS hours
LEFT JOIN {{location_dim}} USING (province_name)
