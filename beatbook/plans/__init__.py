"""Descriptive analyses: rankings, trends and breakdowns, implemented as DataFrame transformations.

Every row counts as one crime, including duplicates. Strings are matched exactly, so spelling variants are distinct.
"""
