WITH revisions AS (
    SELECT
        regexp_extract(cell_name, '(?s)^(.*)_v([0-9]{1,9})\z', 1) AS design, metric,
        regexp_extract(cell_name, '(?s)^(.*)_v([0-9]{1,9})\z', 2)::BIGINT AS revision,
        count(*) AS records, avg(value) AS mean_value
    FROM dataset_records
    WHERE metric <> '' AND regexp_matches(cell_name, '_v[0-9]{1,9}\z')
    GROUP BY ALL
)
SELECT *, lag(revision) OVER in_order AS previous_revision, mean_value - lag(mean_value) OVER in_order AS mean_change
FROM revisions
WINDOW in_order AS (PARTITION BY design, metric ORDER BY revision)
