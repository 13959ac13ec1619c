WITH places AS {{location_dim}}, dates AS {{date_dim}}, facts AS {{weather_daily_facts}}
SELECT 'location_dim' AS table_name, 'primary' AS key_kind, 'location_id' AS key_columns,
       count(*) - count(DISTINCT location_id) AS violations
FROM places
UNION ALL
SELECT 'location_dim', 'primary', 'province_name', count(*) - count(DISTINCT province_name) FROM places
UNION ALL
SELECT 'date_dim', 'primary', 'date_key', count(*) - count(DISTINCT date_key) FROM dates
UNION ALL
SELECT 'weather_daily_facts', 'primary', 'date_key, province_name',
       count(*) - count(DISTINCT date_key || province_name)
FROM facts
UNION ALL
SELECT 'weather_daily_facts', 'foreign', 'date_key', count(*) FROM facts ANTI JOIN dates USING (date_key)
UNION ALL
SELECT 'weather_daily_facts', 'foreign', 'province_name', count(*) FROM facts ANTI JOIN places USING (province_name)
