"""Query plan utilities: truncating lineage through materialized tables, and improving parallelism."""
