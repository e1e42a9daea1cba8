WITH means AS (
    SELECT cell_name, run_id, metric, CASE WHEN min(value) = max(value) THEN min(value) ELSE avg(value) END AS mean
    FROM dataset_records WHERE metric <> '' GROUP BY ALL
)
SELECT
    cell_name, a.metric AS metric_a, b.metric AS metric_b,
    count(*) AS runs,
    CASE WHEN count(DISTINCT a.mean) > 1 AND count(DISTINCT b.mean) > 1 THEN corr(a.mean, b.mean) END AS correlation
FROM means AS a JOIN means AS b USING (cell_name, run_id)
WHERE a.metric < b.metric
GROUP BY cell_name, a.metric, b.metric
HAVING count(*) >= 10
