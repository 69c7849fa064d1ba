"""The five standard reports, which turn CSV exports into text files and chart tables, and their runner."""
