SELECT
    cell_name, metric, count(*) AS records, count(DISTINCT run_id) AS runs,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value, median(value) AS median_value
FROM dataset_records
GROUP BY cell_name, metric
