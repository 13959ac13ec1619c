WITH cells AS {{csv_cells}}, records AS (
    SELECT bucket_name, file_path, cell.line_number::INTEGER AS record_number,
           map_from_entries(list((header.field, nullif(cell.field, '')))) AS record,
           map_from_entries(list((
               header.field,
               CASE WHEN regexp_full_match(cell.field, {{number_form}}) THEN try_cast(cell.field AS DOUBLE) END
           ))) AS numbers
    FROM (SELECT * FROM cells WHERE line_number > 0) AS cell
    JOIN (SELECT * FROM cells WHERE line_number = 0) AS header USING (bucket_name, file_path, column_index)
    GROUP BY ALL
)
SELECT
    bucket_name,
    file_path,
    record_number,
    record['Tinh_thanh'] AS province_name,
    round_even(numbers['Mã thời tiết'], 0)::INTEGER AS weather_code,
    round_even(numbers['Mã thời tiết ngày'], 0)::INTEGER AS daily_weather_code,
    numbers['Nhiệt độ (°C)'] AS temperature_2m,
    numbers['Độ ẩm tương đối (%)'] AS relative_humidity_2m,
    numbers['Điểm sương (°C)'] AS dew_point_2m,
    numbers['Nhiệt độ cảm nhận (°C)'] AS apparent_temperature,
    numbers['Áp suất mực biển (hPa)'] AS pressure_msl,
    numbers['Áp suất bề mặt (hPa)'] AS surface_pressure,
    numbers['Lượng mưa (mm)'] AS precipitation,
    numbers['Độ phủ mây (%)'] AS cloud_cover,
    numbers['Mây thấp (%)'] AS cloud_cover_low,
    numbers['Mây trung (%)'] AS cloud_cover_mid,
    numbers['Mây cao (%)'] AS cloud_cover_high,
    numbers['Tốc độ gió 10m (m/s)'] AS wind_speed_10m,
    numbers['Tốc độ gió 100m (m/s)'] AS wind_speed_100m,
    numbers['Hướng gió 10m (°)'] AS wind_direction_10m,
    numbers['Hướng gió 100m (°)'] AS wind_direction_100m,
    numbers['Tốc độ gió giật 10m (m/s)'] AS wind_gusts_10m,
    numbers['Bức xạ ngắn (W/m2)'] AS shortwave_radiation,
    numbers['Thời gian nắng (s)'] AS sunshine_duration,
    numbers['Bốc hơi tham chiếu FAO giờ (mm)'] AS et0_fao_evapotranspiration,
    numbers['Thiếu hụt áp suất hơi (kPa)'] AS vapour_pressure_deficit,
    numbers['Nhiệt độ tối đa ngày (°C)'] AS daily_temperature_2m_max,
    numbers['Nhiệt độ tối thiểu ngày (°C)'] AS daily_temperature_2m_min,
    numbers['Nhiệt độ trung bình ngày (°C)'] AS daily_temperature_2m_mean,
    numbers['Nhiệt độ cảm nhận tối đa ngày (°C)'] AS daily_apparent_temperature_max,
    numbers['Nhiệt độ cảm nhận tối thiểu ngày (°C)'] AS daily_apparent_temperature_min,
    numbers['Nhiệt độ cảm nhận trung bình ngày (°C)'] AS daily_apparent_temperature_mean,
    numbers['Tổng lượng mưa ngày (mm)'] AS daily_precipitation_sum,
    numbers['Số giờ có mưa (h)'] AS daily_precipitation_hours,
    numbers['Thời lượng ban ngày (s)'] AS daily_daylight_duration,
    numbers['Tổng thời gian nắng ngày (s)'] AS daily_sunshine_duration,
    numbers['Tổng bức xạ ngắn ngày (W/m2)'] AS daily_shortwave_radiation_sum,
    numbers['Tốc độ gió 10m tối đa ngày (m/s)'] AS daily_wind_speed_10m_max,
    numbers['Tốc độ gió giật 10m tối đa ngày (m/s)'] AS daily_wind_gusts_10m_max,
    numbers['Hướng gió ưu thế 10m (°)'] AS daily_wind_direction_10m_dominant,
    numbers['Độ ẩm trung bình ngày (%)'] AS daily_relative_humidity_2m_mean,
    numbers['Điểm sương trung bình ngày (°C)'] AS daily_dew_point_2m_mean,
    numbers['Mây trung bình (%)'] AS daily_cloud_cover_mean,
    numbers['Áp suất bề mặt trung bình (hPa)'] AS daily_surface_pressure_mean,
    numbers['Bốc hơi tham chiếu FAO ngày (mm)'] AS daily_et0_fao_evapotranspiration,
    record['Giờ mặt trời mọc'] AS daily_sunrise,
    record['Giờ mặt trời lặn'] AS daily_sunset,
    CASE WHEN regexp_full_match(record['Datetime'], {{time_form}}) AND record['Datetime'] >= '0001'
         THEN try_cast(record['Datetime'] AS TIMESTAMP) END AS observed_at
FROM records
