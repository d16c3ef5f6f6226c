"""Batch jobs that move data from API responses through the typed layer into the warehouse."""
