WITH measurements AS (
    SELECT *, count(*) OVER (PARTITION BY run_id) AS size
    FROM (
        SELECT DISTINCT
            run_id,
            dense_rank() OVER (ORDER BY cell_name, tool, tool_version, metric, value, "timestamp") AS measurement
        FROM dataset_records
    )
)
SELECT
    a.run_id AS run_a, b.run_id AS run_b, a.size AS size_a, b.size AS size_b,
    count(*) AS shared_count,
    a.size = count(*) AND b.size = count(*) AS is_identical
FROM measurements AS a JOIN measurements AS b ON a.measurement = b.measurement AND a.run_id < b.run_id
GROUP BY a.run_id, b.run_id, a.size, b.size
HAVING count(*) >= 2 AND 5 * count(*) >= 4 * least(a.size, b.size)
