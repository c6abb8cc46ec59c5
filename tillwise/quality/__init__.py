"""Data quality: raw table audits, profiling and pre-publish validation."""
