WITH fields AS (
    SELECT unnest(['cell_name', 'tool', 'tool_version', 'metric', 'timestamp', 'run_id', 'git_sha', 'ingested_at'])
        AS field_name
), cells AS (
    SELECT * FROM dataset_records
    UNPIVOT INCLUDE NULLS (
        text FOR field_name IN (cell_name, tool, tool_version, metric, "timestamp", run_id, git_sha, ingested_at)
    )
)
SELECT
    field_name,
    count(msg_offset) FILTER (text IS NULL) AS null_rows,
    count(*) FILTER (text = '') AS empty_rows,
    count(*) FILTER (text LIKE ' %' OR text LIKE '% ') AS padded_rows,
    count(*) FILTER (regexp_matches(text, '[^\x00-\x7f]')) AS non_ascii_rows,
    count(DISTINCT text) AS distinct_values,
    max(length(text)) AS max_length
FROM fields LEFT JOIN cells USING (field_name)
GROUP BY field_name
