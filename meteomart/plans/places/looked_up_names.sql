SELECT names.province_name,
       round(lat::DECIMAL(18, 8), 4)::DOUBLE AS lat,
       round(lon::DECIMAL(18, 8), 4)::DOUBLE AS lon
FROM (SELECT DISTINCT province_name FROM place_names) AS names
LEFT JOIN (SELECT * FROM gazetteer WHERE NOT isnan(lat) AND NOT isnan(lon))
       ON query_text = names.province_name || ', Vietnam'
