SELECT * FROM {{temperature_trends}} ORDER BY province_name NULLS LAST, date_key DESC
