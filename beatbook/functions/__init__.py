"""Column expressions for parsing and classifying raw fields. Invalid input yields null instead of raising."""
