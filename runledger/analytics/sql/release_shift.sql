WITH means AS (
    SELECT
        tool, tool_version, metric, cell_name, avg(value) AS mean,
        dense_rank() OVER (PARTITION BY tool ORDER BY string_split(tool_version, '.')::INTEGER[], tool_version) AS place
    FROM dataset_records
    WHERE tool <> '' AND metric <> '' AND regexp_full_match(tool_version, '[0-9]{1,9}\.[0-9]{1,9}')
    GROUP BY tool, tool_version, metric, cell_name
)
SELECT
    tool, later.tool_version, metric,
    earlier.tool_version AS previous_version,
    count(*) AS cells,
    avg(later.mean - earlier.mean) AS mean_shift,
    stddev_samp(later.mean - earlier.mean) / sqrt(count(*)) AS standard_error
FROM means AS later JOIN means AS earlier USING (tool, metric, cell_name)
WHERE later.place = earlier.place + 1
GROUP BY ALL
HAVING count(*) >= 2
