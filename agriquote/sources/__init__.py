"""Reading and writing the engine's stored layers: landed CSV snapshots,
vendor bars, Parquet snapshots and layouts, exports and JDBC tables."""
