"""Geospatial reports on area boundaries and stop locations."""
