SELECT * FROM {{export_parquet}}
