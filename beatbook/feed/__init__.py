"""Batch jobs over the change feed of new, revised and withdrawn reports.

Updates may be duplicated or arrive out of order. Rows with the same ``update_id`` are duplicates.
"""
