"""Text preprocessing for LLM training: extraction, filtering, deduplication, pseudonymization and packing.

Nothing else in the library depends on this package. Its operators take documents as a DataFrame with an integer
`doc_id` column and a `text` column. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- duplicate rows produce duplicate results, and empty input produces empty output;
- other columns pass through, but are overwritten if they share a name with an output column.
"""
