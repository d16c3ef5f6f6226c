"""Idempotent writers that can be rerun without duplicating rows."""
