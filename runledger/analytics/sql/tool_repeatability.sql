WITH run_means AS (
    SELECT cell_name, metric, tool, tool_version, run_id, avg(value) AS mean
    FROM dataset_records
    WHERE tool <> '' AND metric <> ''
    GROUP BY ALL
), repeats AS (
    SELECT tool, metric, mean - avg(mean) OVER setup AS deviation, row_number() OVER setup AS run_no
    FROM run_means
    WINDOW setup AS (PARTITION BY cell_name, metric, tool, tool_version)
    QUALIFY count(*) OVER setup > 1
)
SELECT
    tool, metric,
    count(*) FILTER (run_no = 1) AS setups, count(*) AS runs,
    sqrt(sum(deviation * deviation) / (runs - setups)) AS run_stddev
FROM repeats
GROUP BY tool, metric
