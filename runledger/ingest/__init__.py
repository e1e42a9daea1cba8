"""Ingestion of raw lines and messages: metadata enrichment, parsing, validation, batching and export."""
