"""Readers for API responses, landed JSON, GeoJSON and stored feeds."""
