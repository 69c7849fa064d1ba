"""Report ingestion and export: loading, normalising, comparing and writing CSV exports."""
