"""I/O for Parquet tables, CSV exports, published outputs and the shared working folder."""
