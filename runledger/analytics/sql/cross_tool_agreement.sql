WITH means AS (
    SELECT metric, tool, cell_name, avg(value) AS mean
    FROM dataset_records WHERE tool <> '' AND metric <> '' GROUP BY ALL
)
SELECT
    metric, a.tool AS tool_a, b.tool AS tool_b,
    count(*) AS cells,
    avg(a.mean - b.mean) AS mean_difference,
    sqrt(avg(pow(a.mean - b.mean, 2))) AS rms_difference,
    max(abs(a.mean - b.mean)) AS max_difference
FROM means AS a JOIN means AS b USING (metric, cell_name)
WHERE a.tool < b.tool
GROUP BY ALL
