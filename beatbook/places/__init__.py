"""Spatial crime analysis: addresses, districts, map cells and the neighbourhood of each incident.

A report is *located* if its latitude and longitude are within valid ranges and are not (0, 0).
"""
