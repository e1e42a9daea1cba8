WITH centred AS (
    SELECT *, median(value) OVER peers AS group_median, count(*) OVER peers AS peer_rows
    FROM dataset_records
    WHERE metric <> ''
    WINDOW peers AS (PARTITION BY cell_name, metric)
), scaled AS (
    SELECT *, median(abs(value - group_median)) OVER (PARTITION BY cell_name, metric) AS deviation FROM centred
)
SELECT
    delta_version, msg_partition, msg_offset, cell_name, metric, value, run_id, tool, tool_version, git_sha,
    group_median, 0.6745 * (value - group_median) / deviation AS score
FROM scaled
WHERE peer_rows >= 10 AND deviation > 0 AND abs(score) > 3.5
