"""Data quality reports: missing and duplicate messages, rejects, schema drift and latency."""
