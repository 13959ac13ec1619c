"""Column names, CSV labels and schemas.

Inside the library, columns have ASCII names: hourly fields keep the archive's name and daily fields get the
prefix ``daily_``, because three names occur at both grains. The Vietnamese labels appear only in CSV files
and in the relational copy.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The archive's hourly variables and their labels in the history CSV.
HOURLY_LABELS = {
    "temperature_2m": "Nhiệt độ (°C)",
    "relative_humidity_2m": "Độ ẩm tương đối (%)",
    "dew_point_2m": "Điểm sương (°C)",
    "apparent_temperature": "Nhiệt độ cảm nhận (°C)",
    "pressure_msl": "Áp suất mực biển (hPa)",
    "surface_pressure": "Áp suất bề mặt (hPa)",
    "precipitation": "Lượng mưa (mm)",
    "cloud_cover": "Độ phủ mây (%)",
    "cloud_cover_low": "Mây thấp (%)",
    "cloud_cover_mid": "Mây trung (%)",
    "cloud_cover_high": "Mây cao (%)",
    "wind_speed_10m": "Tốc độ gió 10m (m/s)",
    "wind_speed_100m": "Tốc độ gió 100m (m/s)",
    "wind_direction_10m": "Hướng gió 10m (°)",
    "wind_direction_100m": "Hướng gió 100m (°)",
    "wind_gusts_10m": "Tốc độ gió giật 10m (m/s)",
    "weather_code": "Mã thời tiết",
    "shortwave_radiation": "Bức xạ ngắn (W/m2)",
    "sunshine_duration": "Thời gian nắng (s)",
    "et0_fao_evapotranspiration": "Bốc hơi tham chiếu FAO giờ (mm)",
    "vapour_pressure_deficit": "Thiếu hụt áp suất hơi (kPa)",
}

# The archive's daily variables and their labels in the history CSV.
DAILY_LABELS = {
    "weather_code": "Mã thời tiết ngày",
    "temperature_2m_max": "Nhiệt độ tối đa ngày (°C)",
    "temperature_2m_min": "Nhiệt độ tối thiểu ngày (°C)",
    "temperature_2m_mean": "Nhiệt độ trung bình ngày (°C)",
    "apparent_temperature_max": "Nhiệt độ cảm nhận tối đa ngày (°C)",
    "apparent_temperature_min": "Nhiệt độ cảm nhận tối thiểu ngày (°C)",
    "apparent_temperature_mean": "Nhiệt độ cảm nhận trung bình ngày (°C)",
    "precipitation_sum": "Tổng lượng mưa ngày (mm)",
    "precipitation_hours": "Số giờ có mưa (h)",
    "daylight_duration": "Thời lượng ban ngày (s)",
    "sunshine_duration": "Tổng thời gian nắng ngày (s)",
    "shortwave_radiation_sum": "Tổng bức xạ ngắn ngày (W/m2)",
    "wind_speed_10m_max": "Tốc độ gió 10m tối đa ngày (m/s)",
    "wind_gusts_10m_max": "Tốc độ gió giật 10m tối đa ngày (m/s)",
    "wind_direction_10m_dominant": "Hướng gió ưu thế 10m (°)",
    "relative_humidity_2m_mean": "Độ ẩm trung bình ngày (%)",
    "dew_point_2m_mean": "Điểm sương trung bình ngày (°C)",
    "cloud_cover_mean": "Mây trung bình (%)",
    "surface_pressure_mean": "Áp suất bề mặt trung bình (hPa)",
    "et0_fao_evapotranspiration": "Bốc hơi tham chiếu FAO ngày (mm)",
    "sunrise": "Giờ mặt trời mọc",
    "sunset": "Giờ mặt trời lặn",
}

DAILY_PREFIX = "daily_"

# Maps every history column to its label, including the two key columns.
LABELS = {
    "province_name": "Tinh_thanh",
    **HOURLY_LABELS,
    **{DAILY_PREFIX + name: label for name, label in DAILY_LABELS.items()},
    "observed_at": "Datetime",
}

HISTORY_KEY = ("province_name", "observed_at")
REQUEST_KEY = ("run_date", "province_name", "block_start", "block_end")
CODE_COLUMNS = ("weather_code", "daily_weather_code")
CLOCK_COLUMNS = ("daily_sunrise", "daily_sunset")


def order_history_columns(columns: list[str]) -> list[str]:
    """Order the columns: province, the two weather codes, the remaining columns in input order, then timestamp."""
    sort_priority = {
        "province_name": -3,
        "weather_code": -2,
        "daily_weather_code": -1,
        "observed_at": 1,
    }
    return sorted(columns, key=lambda name: sort_priority.get(name, 0))


def _history_type(name: str) -> DataType:
    if name == "observed_at":
        return TimestampNTZType()
    if name == "province_name" or name in CLOCK_COLUMNS:
        return StringType()
    return IntegerType() if name in CODE_COLUMNS else DoubleType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


HISTORY_COLUMNS = order_history_columns(list(LABELS))
_HISTORY_TYPES = {name: _history_type(name) for name in HISTORY_COLUMNS}
FIELD_COLUMNS = [name for name in HISTORY_COLUMNS if name not in HISTORY_KEY]
MEASURE_COLUMNS = [
    name for name, data_type in _HISTORY_TYPES.items() if data_type == DoubleType()
]

HISTORY_SCHEMA = _build_schema(**_HISTORY_TYPES)

# The history before cleaning: row_id records arrival order, and timestamps are unparsed strings.
RAW_HISTORY_SCHEMA = _build_schema(
    row_id=LongType(), **{**_HISTORY_TYPES, "observed_at": StringType()}
)

# One row per archive API call. A null status indicates a connection error.
ATTEMPT_SCHEMA = _build_schema(
    response_id=LongType(),
    run_date=DateType(),
    province_name=StringType(),
    lat=DoubleType(),
    lon=DoubleType(),
    block_start=DateType(),
    block_end=DateType(),
    received_at=TimestampNTZType(),
    http_status=IntegerType(),
    body=StringType(),
)

LOCATION_SCHEMA = _build_schema(
    province_name=StringType(), lat=DoubleType(), lon=DoubleType()
)
PLACE_NAME_SCHEMA = _build_schema(province_name=StringType())
GAZETTEER_SCHEMA = _build_schema(
    query_text=StringType(), lat=DoubleType(), lon=DoubleType()
)
BUCKET_FILE_SCHEMA = _build_schema(
    bucket_name=StringType(),
    file_path=StringType(),
    modified_at=TimestampNTZType(),
    file_text=StringType(),
)
EXPORT_FILE_SCHEMA = _build_schema(
    file_path=StringType(), size_bytes=LongType(), modified_at=TimestampNTZType()
)
