"""Marts and reports on ridership and bus service."""
