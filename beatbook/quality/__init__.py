"""Data quality checks for stored reports: profiling, validation rules, label conflicts, duplicates and audit samples."""
