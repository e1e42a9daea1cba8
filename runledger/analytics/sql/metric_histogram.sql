SELECT metric, bin_start, count(*) AS records, max(share) AS cumulative_share
FROM (
    SELECT metric, floor(value * 2) / 2 AS bin_start, cume_dist() OVER (PARTITION BY metric ORDER BY value) AS share
    FROM dataset_records
)
GROUP BY metric, bin_start
