"""Data quality gates that validate data before publishing, and audits that diagnose problems in a feed."""
